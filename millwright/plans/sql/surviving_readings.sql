-- The one valid reading per key that each delivery keeps.
SELECT *
FROM valid_readings
QUALIFY row_number() OVER (
    PARTITION BY delivery, timestamp_ts, factory_id, line_id, order_id, product_id
    ORDER BY timestamp, shift, planned_qty, produced_qty, scrap_qty, defects_count, defect_type,
        cycle_time_s, oee, availability, performance, quality, machine_state, downtime_reason,
        maintenance_type, maintenance_due_date, vibration_mm_s, temperature_c, pressure_bar,
        energy_kwh, operator_id, workorder_status
) = 1
