-- CSV cannot tell empty text from null.
SELECT * REPLACE (
    nullif(factory_id, '') AS factory_id,
    nullif(line_id, '') AS line_id,
    nullif(shift, '') AS shift,
    nullif(order_id, '') AS order_id,
    nullif(product_id, '') AS product_id,
    nullif(operator_id, '') AS operator_id,
    nullif(machine_state, '') AS machine_state,
    nullif(downtime_reason, '') AS downtime_reason,
    nullif(maintenance_type_signal, '') AS maintenance_type_signal,
    nullif(workorder_status, '') AS workorder_status,
    nullif(operator_name, '') AS operator_name,
    nullif(operator_team, '') AS operator_team,
    nullif(operator_skill_level, '') AS operator_skill_level,
    nullif(operator_factory_id, '') AS operator_factory_id,
    nullif(operator_primary_line, '') AS operator_primary_line,
    nullif(operator_primary_shift, '') AS operator_primary_shift,
    nullif(maintenance_event_id, '') AS maintenance_event_id,
    nullif(maintenance_type_event, '') AS maintenance_type_event,
    nullif(maintenance_reason, '') AS maintenance_reason,
    nullif(maintenance_outcome, '') AS maintenance_outcome
)
FROM fact_table
