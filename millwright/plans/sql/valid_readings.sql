-- Valid readings with defaults and derived columns. Delivery 1 is the first, 2 the next.
SELECT
    r.* REPLACE (
        coalesce(planned_qty, 0) AS planned_qty,
        coalesce(produced_qty, 0) AS produced_qty,
        coalesce(scrap_qty, 0) AS scrap_qty,
        coalesce(defects_count, 0) AS defects_count,
        coalesce(energy_kwh, 0) AS energy_kwh
    ),
    taken.parsed_ts AS timestamp_ts,
    due.parsed_date AS maintenance_due_date_dt,
    lower(trim(shift, ' ')) AS shift_norm,
    lower(trim(machine_state, ' ')) AS machine_state_norm,
    lower(trim(downtime_reason, ' ')) AS downtime_reason_norm,
    lower(trim(maintenance_type, ' ')) AS maintenance_type_norm,
    lower(trim(workorder_status, ' ')) AS workorder_status_norm
FROM (
    SELECT 1 AS delivery, * FROM production_readings
    UNION ALL SELECT 2, * FROM reading_updates
) AS r
JOIN parsed_times AS taken ON taken.raw_text = r.timestamp
LEFT JOIN parsed_times AS due ON due.raw_text = r.maintenance_due_date
WHERE taken.parsed_ts IS NOT NULL
    AND factory_id IS NOT NULL
    AND line_id IS NOT NULL
    AND least(r.planned_qty, r.produced_qty, r.scrap_qty, r.defects_count, 0) = 0
