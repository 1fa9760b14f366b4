SELECT
    factory_id, spare_code,
    count(*) AS quantity,
    count(DISTINCT event_id) AS event_count,
    count(DISTINCT event_id) FILTER (is_breakdown) AS breakdown_count,
    max(start_ts) AS last_used
FROM spare_mentions
GROUP BY ALL
