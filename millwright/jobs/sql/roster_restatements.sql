WITH compared AS (
    SELECT
        version, arrived_at, operator_id, timestamp, operator_valid_from,
        lag(operator_valid_from) OVER of_reading AS valid_from_before,
        shown IS DISTINCT FROM lag(shown) OVER of_reading AS differs
    FROM (SELECT *, struct_pack(*COLUMNS('^operator_')) AS shown FROM dated_fact_versions)
    WINDOW of_reading AS (
        PARTITION BY timestamp, factory_id, line_id, order_id, product_id ORDER BY version
    )
)
SELECT
    arrived_at,
    operator_id,
    count(*) AS restated_rows,
    count(*) FILTER (valid_from_before IS NULL) AS gained_rows,
    count(*) FILTER (operator_valid_from IS NULL) AS lost_rows,
    min(timestamp) AS first_reading,
    max(timestamp) AS last_reading
FROM compared
WHERE version > 0 AND differs
GROUP BY ALL
