-- Known change-log defects per check.
WITH d AS (SELECT DISTINCT * FROM label_change_log),
c AS (
    SELECT
        (SELECT count(*) FROM label_change_log) - (SELECT count(DISTINCT id) FROM label_change_log) AS REPLAYED_ROWS,
        count(*) FILTER (WHERE created_at IS NULL) AS NULL_CREATED_AT,
        count(*) FILTER (WHERE owner_entity_id IS NULL OR owner_entity_type IS NULL OR entity_id IS NULL
                         OR entity_type IS NULL OR team IS NULL) AS NULL_SCOPE_COLUMN,
        count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('INSERT', 'UPDATE', 'DELETE')) AS UNKNOWN_EVENT_TYPE,
        count(*) FILTER (WHERE label IS NULL) AS NULL_LABEL,
        count(*) FILTER (WHERE _sdc_batched_at > created_at + INTERVAL 24 HOURS) AS LATE_ARRIVAL,
        count(*) FILTER (WHERE NOT coalesce(team = 'AML' AND owner_entity_type = 'PROFILE'
            AND entity_type IN ('TRANSFER', 'CARD_TRANSACTION', 'DIRECT_DEBIT_TRANSACTION'), false)) AS OUT_OF_SCOPE
    FROM d
)
SELECT check_name, CAST(row_count AS BIGINT) AS row_count FROM c
UNPIVOT (row_count FOR check_name IN (REPLAYED_ROWS, NULL_CREATED_AT, NULL_SCOPE_COLUMN, UNKNOWN_EVENT_TYPE,
                                      NULL_LABEL, LATE_ARRIVAL, OUT_OF_SCOPE))
