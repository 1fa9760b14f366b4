WITH runs AS (
    SELECT
        factory_id, line_id, order_id, product_id,
        min(timestamp_ts) AS began,
        max(timestamp_ts) AS ended,
        min(timestamp_ts) FILTER (machine_state_norm = 'running' AND produced_qty > scrap_qty)
            AS first_good
    FROM clean_readings
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
),
successions AS (
    SELECT
        *,
        lag(product_id) OVER of_line AS from_product,
        lag(ended) OVER of_line AS previous_end,
        (epoch_us(first_good) - epoch_us(previous_end)) / 1e6 AS duration_s
    FROM runs
    WINDOW of_line AS (PARTITION BY factory_id, line_id ORDER BY began, order_id, product_id)
)
SELECT
    factory_id, from_product,
    product_id AS to_product,
    count(*) AS changeover_count,
    count(duration_s) AS completed_count,
    sum(duration_s) AS total_s,
    median(duration_s) AS median_s
FROM successions
WHERE from_product <> product_id AND previous_end < began
GROUP BY ALL
