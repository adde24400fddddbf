-- The existing metric over the mature window, one row per movement.
SELECT CAST(money_movement_id AS VARCHAR) AS money_movement_id, max(action_amount_gbp) AS action_amount_gbp,
    count(*) AS row_count
FROM sar_value_kri
WHERE action_completed_at_timestamp >= TIMESTAMP '2025-01-01' AND action_completed_at_timestamp < TIMESTAMP '2026-05-03'
  AND included_in_90d_sar_vol_kri = true AND subject_alert_type_enhanced IS NOT NULL
GROUP BY 1
