SELECT
    r.factory_id, r.line_id,
    CASE
        WHEN r.operator_id IS NULL THEN 'missing'
        WHEN o.operator_id IS NULL THEN 'unknown'
        WHEN o.factory_id IS DISTINCT FROM r.factory_id THEN 'other_factory'
        WHEN o.primary_line IS DISTINCT FROM r.line_id THEN 'other_line'
        ELSE 'home'
    END AS status,
    count(*) AS reading_count,
    count(DISTINCT r.operator_id) AS operator_count,
    sum(r.produced_qty)::BIGINT AS produced_qty
FROM clean_readings AS r
LEFT JOIN clean_operators AS o ON o.operator_id = r.operator_id
GROUP BY ALL
