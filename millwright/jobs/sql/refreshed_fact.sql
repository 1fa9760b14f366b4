SELECT * EXCLUDE (version) FROM fact_versions WHERE version = 2
