SELECT
    timestamp_ts, factory_id, line_id, order_id, product_id,
    count(*) AS row_count,
    count(DISTINCT row(shift, planned_qty, produced_qty, scrap_qty, defects_count, defect_type,
        cycle_time_s, oee, availability, performance, quality, machine_state, downtime_reason,
        maintenance_type, maintenance_due_date, vibration_mm_s, temperature_c, pressure_bar,
        energy_kwh, operator_id, workorder_status)) AS version_count,
    min(produced_qty) AS min_produced_qty,
    max(produced_qty) AS max_produced_qty
FROM valid_readings
WHERE delivery = 1
GROUP BY ALL
HAVING count(*) > 1
