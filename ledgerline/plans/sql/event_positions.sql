-- Position, previous label, lifecycle and running count of every selected event.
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
)
SELECT id, event_sequence, previous_label, lifecycle_number, active_after,
    coalesce(min(CASE WHEN event_type = 'INSERT' THEN created_at END) OVER l, min(created_at) OVER l) AS lifecycle_created_at
FROM o
WINDOW l AS (PARTITION BY owner_entity_id, owner_entity_type, entity_id, entity_type, team, lifecycle_number)
