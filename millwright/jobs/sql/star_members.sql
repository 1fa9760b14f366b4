-- Keys count a dimension's members by their first load, and within a load by their ids.
WITH mentions AS (
    SELECT
        'line' AS dimension, factory_id, line_id AS member_id, NULL::VARCHAR AS label,
        version, produced_qty
    FROM fact_versions
    UNION ALL SELECT 'product', NULL, product_id, NULL, version, produced_qty FROM fact_versions
    UNION ALL
    SELECT 'operator', NULL, operator_id, operator_team, version, produced_qty FROM fact_versions
    UNION ALL
    SELECT 'event', NULL, maintenance_event_id, maintenance_reason, version, produced_qty
    FROM fact_versions
)
SELECT
    dimension, factory_id, member_id,
    row_number() OVER (PARTITION BY dimension ORDER BY min(version), factory_id, member_id)
        AS member_key,
    min(version)::INTEGER AS first_load,
    arg_max_null(label, version) AS label,
    count(*) FILTER (version = 2) AS fact_rows,
    coalesce(sum(produced_qty) FILTER (version = 2), 0)::BIGINT AS produced_qty
FROM mentions
GROUP BY dimension, factory_id, member_id
