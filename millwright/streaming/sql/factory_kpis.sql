SELECT * EXCLUDE (depth, line_id, maintenance_type_norm) FROM maintenance_kpi_rollup WHERE depth = 1
