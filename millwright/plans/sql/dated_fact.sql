SELECT * EXCLUDE (version, arrived_at)
FROM dated_fact_versions
WHERE version = (SELECT max(version) FROM change_deliveries)
