-- Maintenance spend per factory, calendar week and type of work, in Spark SQL.
-- A starting point for statements of your own: the CSV source is called maintenance_events.
SELECT
    factory_id,
    CASE WHEN string(start_time) RLIKE r'^\s*\d{4}-\d\d-\d\d([ T]|\s*\z)'
        THEN trunc(try_to_date(string(start_time)), 'WEEK')
    END AS week_start,
    lower(trim(maintenance_type)) AS maintenance_type,
    count(*) AS event_count,
    sum(bigint(downtime_min)) AS downtime_min,
    sum(double(cost_eur)) AS cost_eur
FROM maintenance_events
WHERE downtime_min >= 0 AND cost_eur >= 0
GROUP BY ALL;
