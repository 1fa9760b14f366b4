-- The names and types that each feed's files are meant to have, in file order.
SELECT 'readings' AS feed, list(column_name) AS names, list(column_type) AS types
FROM (DESCRIBE production_readings)
UNION ALL SELECT 'events', list(column_name), list(column_type) FROM (DESCRIBE maintenance_events)
UNION ALL SELECT 'roster', list(column_name), list(column_type) FROM (DESCRIBE operator_roster)
