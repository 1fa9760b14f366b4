SELECT
    a.event_id AS first_event_id,
    b.event_id AS second_event_id,
    a.factory_id, a.line_id,
    (epoch_us(least(a.end_ts, b.end_ts)) - epoch_us(b.start_ts)) / 1e6 AS overlap_s,
    (a.start_ts <= b.start_ts AND b.end_ts <= a.end_ts)
        OR (b.start_ts <= a.start_ts AND a.end_ts <= b.end_ts) AS is_nested
FROM clean_events AS a
JOIN clean_events AS b ON a.factory_id = b.factory_id AND a.line_id = b.line_id
WHERE (a.start_ts, a.event_id) < (b.start_ts, b.event_id) AND b.start_ts <= a.end_ts
