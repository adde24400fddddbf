-- Per complete scope: running active-count measures, event-type counts and the first event type.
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
)
SELECT owner_entity_id, owner_entity_type, entity_id, entity_type, team,
    CAST(min(after - d) AS BIGINT) AS min_active_before,
    CAST(max(after) AS BIGINT) AS max_active_after,
    CAST(max(after) - min(after) AS BIGINT) AS active_count_range,
    CAST(count(*) FILTER (WHERE event_type = 'INSERT') AS BIGINT) AS insert_count,
    CAST(count(*) FILTER (WHERE event_type = 'DELETE') AS BIGINT) AS delete_count,
    CAST(count(*) FILTER (WHERE event_type = 'UPDATE') AS BIGINT) AS update_count,
    CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS null_timestamp_count,
    CAST(count(*) FILTER (WHERE event_type = 'UPDATE' AND after <> 1) AS BIGINT) AS invalid_update_count,
    max(CASE WHEN seq = 1 THEN event_type END) AS first_event_type
FROM o
GROUP BY ALL
