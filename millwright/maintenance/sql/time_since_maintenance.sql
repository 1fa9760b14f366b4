SELECT
    r.timestamp_ts, r.factory_id, r.line_id, r.order_id, r.product_id,
    done.event_id AS last_event_id,
    (epoch_us(r.timestamp_ts) - epoch_us(done.end_ts)) / 1e6 AS since_maintenance_s,
    coming.event_id AS next_breakdown_id,
    (epoch_us(coming.start_ts) - epoch_us(r.timestamp_ts)) / 1e6 AS until_breakdown_s
FROM clean_readings AS r
ASOF LEFT JOIN (
    SELECT factory_id, line_id, end_ts, min(event_id) AS event_id FROM clean_events GROUP BY ALL
) AS done ON done.factory_id = r.factory_id AND done.line_id = r.line_id
    AND r.timestamp_ts > done.end_ts
ASOF LEFT JOIN (
    SELECT factory_id, line_id, start_ts, min(event_id) AS event_id
    FROM flagged_events
    WHERE is_breakdown
    GROUP BY ALL
) AS coming ON coming.factory_id = r.factory_id AND coming.line_id = r.line_id
    AND r.timestamp_ts < coming.start_ts
