SELECT DISTINCT
    r.timestamp_ts, r.factory_id, r.line_id, r.order_id, r.product_id,
    e.event_id, e.start_ts, e.end_ts
FROM valid_readings AS r
JOIN valid_events AS e ON e.factory_id = r.factory_id AND e.line_id = r.line_id
    AND r.timestamp_ts BETWEEN e.start_ts AND e.end_ts
WHERE r.delivery = 1 AND e.delivery = 1 AND r.produced_qty > 0
