-- Reconstruction status of each complete scope, by ordered rules.
WITH ev AS (
    SELECT DISTINCT * FROM label_change_log
    WHERE team = 'AML' AND owner_entity_type = 'PROFILE'
      AND entity_type IN ('TRANSFER', 'CARD_TRANSACTION', 'DIRECT_DEBIT_TRANSACTION')
      AND owner_entity_id IS NOT NULL AND owner_entity_type IS NOT NULL AND entity_id IS NOT NULL
      AND entity_type IS NOT NULL AND team IS NOT NULL
),
o AS (
    SELECT *,
        CASE event_type WHEN 'INSERT' THEN 1 WHEN 'DELETE' THEN -1 ELSE 0 END AS d,
        row_number() OVER s AS seq,
        sum(CASE event_type WHEN 'INSERT' THEN 1 WHEN 'DELETE' THEN -1 ELSE 0 END)
            OVER (s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after
    FROM ev
    WINDOW s AS (PARTITION BY owner_entity_id, owner_entity_type, entity_id, entity_type, team
                 ORDER BY created_at ASC NULLS LAST, id)
),
d AS (
    SELECT owner_entity_id, owner_entity_type, entity_id, entity_type, team,
        min(after - d) AS mb, max(after) AS ma,
        count(*) FILTER (WHERE event_type = 'INSERT') AS ins,
        count(*) FILTER (WHERE event_type = 'UPDATE') AS upd,
        count(*) FILTER (WHERE created_at IS NULL) AS nts,
        count(*) FILTER (WHERE event_type = 'UPDATE' AND after <> 1) AS bad,
        max(CASE WHEN seq = 1 THEN event_type END) AS first_type
    FROM o GROUP BY ALL
),
c AS (
    SELECT *, CASE
        WHEN nts > 0 OR first_type <> 'INSERT' OR mb < 0 THEN 'INCOMPLETE_HISTORY'
        WHEN ma > 1 AND upd > 0 THEN 'AMBIGUOUS_PARALLEL_UPDATE'
        WHEN bad > 0 THEN 'INCOMPLETE_HISTORY'
        WHEN ma > 1 THEN 'EXACT_PARALLEL_NO_UPDATE'
        ELSE 'EXACT_SINGLE_ACTIVE_LABEL' END AS reconstruction_status
    FROM d
)
SELECT owner_entity_id, owner_entity_type, entity_id, entity_type, team, reconstruction_status,
    (reconstruction_status = 'INCOMPLETE_HISTORY' AND first_type = 'UPDATE' AND ins = 0 AND nts = 0) AS is_left_censored
FROM c
