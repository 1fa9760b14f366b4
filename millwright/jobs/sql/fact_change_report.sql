WITH grouped AS (
    SELECT
        version, timestamp, factory_id, line_id, order_id, product_id, maintenance_event_id,
        row(shift, operator_id, planned_qty, produced_qty, scrap_qty, defects_count, cycle_time_s,
            oee, availability, performance, quality, machine_state, downtime_reason,
            maintenance_type_signal, maintenance_due_date, vibration_mm_s, temperature_c,
            pressure_bar, energy_kwh, workorder_status) AS reading_part,
        row(operator_name, operator_team, operator_skill_level, operator_reliability_score,
            operator_hourly_rate_eur, operator_factory_id, operator_primary_line,
            operator_primary_shift) AS operator_part,
        row(maintenance_event_id, maintenance_type_event, maintenance_reason, maintenance_outcome,
            maintenance_downtime_min, maintenance_cost_eur, maintenance_start_time,
            maintenance_end_time, in_maintenance_window, is_unplanned_breakdown) AS window_part
    FROM fact_versions
),
compared AS (
    SELECT
        n.timestamp, n.factory_id, n.line_id, n.order_id, n.product_id,
        if(o.version IS NULL, 'insert', 'update') AS change_type,
        if(o.version = 1, o.reading_part IS DISTINCT FROM n.reading_part, NULL) AS reading_changed,
        if(o.version = 1, o.operator_part IS DISTINCT FROM n.operator_part, NULL)
            AS operator_changed,
        if(o.version = 1, o.window_part IS DISTINCT FROM n.window_part, NULL) AS window_changed,
        o.maintenance_event_id AS old_event_id,
        n.maintenance_event_id AS new_event_id
    FROM grouped AS n
    LEFT JOIN grouped AS o ON o.version = 1
        AND o.timestamp = n.timestamp AND o.factory_id = n.factory_id AND o.line_id = n.line_id
        AND o.order_id IS NOT DISTINCT FROM n.order_id
        AND o.product_id IS NOT DISTINCT FROM n.product_id
    WHERE n.version = 2
)
SELECT *
FROM compared
WHERE change_type = 'insert' OR reading_changed OR operator_changed OR window_changed
