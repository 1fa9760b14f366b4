-- The fact table with the records in force, once per version of the records.
SELECT
    f.* REPLACE (
        r.operator_name AS operator_name,
        r.operator_team AS operator_team,
        r.operator_skill_level AS operator_skill_level,
        r.operator_reliability_score AS operator_reliability_score,
        r.operator_hourly_rate_eur AS operator_hourly_rate_eur,
        r.operator_factory_id AS operator_factory_id,
        r.operator_primary_line AS operator_primary_line,
        r.operator_primary_shift AS operator_primary_shift
    ),
    r.operator_valid_from
FROM (SELECT * FROM fact_table JOIN change_deliveries ON true) AS f
ASOF LEFT JOIN record_versions AS r
    ON f.version = r.version
    AND f.operator_id = r.operator_id
    AND f.timestamp::DATE >= r.operator_valid_from
