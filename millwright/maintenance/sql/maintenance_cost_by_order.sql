WITH shares AS (
    SELECT e.*, r.order_id, count(*) OVER (PARTITION BY e.event_id) AS parts
    FROM clean_events AS e
    LEFT JOIN clean_readings AS r ON r.factory_id = e.factory_id AND r.line_id = e.line_id
        AND r.timestamp_ts BETWEEN e.start_ts AND e.end_ts
)
SELECT
    factory_id, order_id,
    count(DISTINCT event_id) AS event_count,
    sum(cost_eur / parts) AS allocated_cost_eur,
    sum(downtime_min / parts) AS allocated_downtime_min
FROM shares
GROUP BY ALL
