-- The fact table after the first delivery (version 1) and after the next one (version 2).
WITH r AS (SELECT 1 AS version, * FROM clean_readings UNION ALL SELECT 2, * FROM merged_readings),
e AS (SELECT 1 AS version, * FROM clean_events UNION ALL SELECT 2, * FROM merged_events),
o AS (SELECT 1 AS version, * FROM clean_operators UNION ALL SELECT 2, * FROM merged_operators)
SELECT
    r.version,
    r.timestamp_ts AS timestamp, r.factory_id, r.line_id, r.shift_norm AS shift,
    r.order_id, r.product_id, r.operator_id,
    r.planned_qty, r.produced_qty, r.scrap_qty, r.defects_count,
    r.cycle_time_s, r.oee, r.availability, r.performance, r.quality,
    r.machine_state_norm AS machine_state,
    r.downtime_reason_norm AS downtime_reason,
    r.maintenance_type_norm AS maintenance_type_signal,
    r.maintenance_due_date_dt AS maintenance_due_date,
    r.vibration_mm_s, r.temperature_c, r.pressure_bar, r.energy_kwh,
    r.workorder_status_norm AS workorder_status,
    o.name_norm AS operator_name,
    o.team_norm AS operator_team,
    o.skill_level_norm AS operator_skill_level,
    o.reliability_score AS operator_reliability_score,
    o.hourly_rate_eur AS operator_hourly_rate_eur,
    o.factory_id AS operator_factory_id,
    o.primary_line AS operator_primary_line,
    o.primary_shift AS operator_primary_shift,
    e.event_id AS maintenance_event_id,
    e.maintenance_type_norm AS maintenance_type_event,
    e.reason_norm AS maintenance_reason,
    e.outcome_norm AS maintenance_outcome,
    e.downtime_min AS maintenance_downtime_min,
    e.cost_eur AS maintenance_cost_eur,
    e.start_ts AS maintenance_start_time,
    e.end_ts AS maintenance_end_time,
    (e.event_id IS NOT NULL)::INTEGER AS in_maintenance_window,
    coalesce(regexp_matches(e.reason_norm, 'unplanned|breakdown'), false)::INTEGER
        AS is_unplanned_breakdown
FROM r
LEFT JOIN o ON o.version = r.version AND o.operator_id = r.operator_id
LEFT JOIN e ON e.version = r.version AND e.factory_id = r.factory_id AND e.line_id = r.line_id
    AND r.timestamp_ts BETWEEN e.start_ts AND e.end_ts
QUALIFY row_number() OVER (
    PARTITION BY r.version, r.timestamp_ts, r.factory_id, r.line_id, r.order_id, r.product_id
    ORDER BY e.start_ts DESC, e.event_id
) = 1
