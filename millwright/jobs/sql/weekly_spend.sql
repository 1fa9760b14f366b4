SELECT
    factory_id,
    date_trunc('week', started.parsed_date)::DATE AS week_start,
    lower(trim(maintenance_type, ' ')) AS maintenance_type,
    count(*) AS event_count,
    sum(downtime_min)::BIGINT AS downtime_min,
    sum(cost_eur) AS cost_eur
FROM countable_events
LEFT JOIN parsed_times AS started ON started.raw_text = start_time
GROUP BY 1, 2, 3
