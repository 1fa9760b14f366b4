SELECT
    e.event_id, e.factory_id, e.line_id, e.downtime_min,
    (epoch_us(e.end_ts) - epoch_us(e.start_ts)) / 60e6 AS window_min,
    abs(window_min - e.downtime_min) > 1 AS downtime_mismatch,
    count(r.timestamp_ts) AS reading_count,
    count(*) FILTER (r.produced_qty > 0) AS producing_readings,
    coalesce(sum(r.produced_qty), 0)::BIGINT AS produced_qty
FROM clean_events AS e
LEFT JOIN clean_readings AS r ON r.factory_id = e.factory_id AND r.line_id = e.line_id
    AND r.timestamp_ts BETWEEN e.start_ts AND e.end_ts
GROUP BY e.event_id, e.factory_id, e.line_id, e.downtime_min, e.start_ts, e.end_ts
