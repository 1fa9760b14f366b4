WITH neighbours AS (
    SELECT
        factory_id, line_id,
        lag(timestamp_ts) OVER (PARTITION BY factory_id, line_id ORDER BY timestamp_ts)
            AS gap_start,
        timestamp_ts AS gap_end
    FROM clean_readings
)
SELECT
    *,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_s,
    EXISTS (
        SELECT 1
        FROM clean_events AS e
        WHERE e.factory_id = n.factory_id AND e.line_id = n.line_id
            AND e.start_ts < n.gap_end AND e.end_ts > n.gap_start
    ) AS during_maintenance
FROM neighbours AS n
WHERE gap_end > gap_start + INTERVAL 2 HOUR
