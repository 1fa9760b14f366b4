SELECT * EXCLUDE (depth, factory_id, line_id, maintenance_type_norm)
FROM maintenance_kpi_rollup
WHERE depth = 0
