-- Label-to-label UPDATE transitions and the scopes they occur in.
WITH ev AS (
    SELECT DISTINCT * FROM label_change_log
    WHERE team = 'AML' AND owner_entity_type = 'PROFILE'
      AND entity_type IN ('TRANSFER', 'CARD_TRANSACTION', 'DIRECT_DEBIT_TRANSACTION')
),
o AS (
    SELECT *,
        CAST(row_number() OVER s AS INTEGER) AS event_sequence,
        lag(label) OVER s AS previous_label,
        CAST(sum(CASE WHEN event_type = 'INSERT' THEN 1 ELSE 0 END) OVER (s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS lifecycle_number,
        CAST(sum(CASE event_type WHEN 'INSERT' THEN 1 WHEN 'DELETE' THEN -1 ELSE 0 END)
            OVER (s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS active_after
    FROM ev
    WINDOW s AS (PARTITION BY owner_entity_id, owner_entity_type, entity_id, entity_type, team
                 ORDER BY created_at ASC NULLS LAST, id)
),
t AS (
    SELECT previous_label AS from_label, label AS to_label, owner_entity_id, owner_entity_type, entity_id, entity_type, team,
        count(*) AS n
    FROM o WHERE event_type = 'UPDATE' AND label IS DISTINCT FROM previous_label GROUP BY ALL
)
SELECT from_label, to_label, CAST(sum(n) AS BIGINT) AS transition_count, count(*) AS scope_count FROM t GROUP BY ALL
