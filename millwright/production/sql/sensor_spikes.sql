SELECT
    timestamp_ts, factory_id, line_id, order_id, product_id, vibration_mm_s,
    count(*) OVER baseline AS baseline_count,
    avg(vibration_mm_s) OVER baseline AS baseline_mean,
    (vibration_mm_s - baseline_mean) / stddev_samp(vibration_mm_s) OVER baseline AS z_score
FROM clean_readings
WHERE produced_qty > 0 AND isfinite(vibration_mm_s)
WINDOW baseline AS (
    PARTITION BY factory_id, line_id ORDER BY timestamp_ts
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY baseline_count >= 12
    AND min(vibration_mm_s) OVER baseline < max(vibration_mm_s) OVER baseline
    AND abs(z_score) > 4
