-- The 100 owners with the most selected events.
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
p AS (
    SELECT owner_entity_id, count(*) AS event_count,
        count(DISTINCT (owner_entity_type, entity_id, entity_type, team)) AS scope_count
    FROM ev WHERE owner_entity_id IS NOT NULL GROUP BY owner_entity_id
)
SELECT CAST(row_number() OVER (ORDER BY event_count DESC, owner_entity_id) AS INTEGER) AS rank, owner_entity_id,
    event_count, scope_count
FROM p ORDER BY event_count DESC, owner_entity_id LIMIT 100
