WITH shares AS (
    SELECT
        r.factory_id, r.order_id, o.hourly_rate_eur,
        o.operator_id IS NOT NULL AS is_staffed,
        1 / count(*) OVER (PARTITION BY r.operator_id, date_trunc('hour', r.timestamp_ts)) AS hours
    FROM clean_readings AS r
    LEFT JOIN clean_operators AS o ON o.operator_id = r.operator_id
)
SELECT
    factory_id, order_id,
    coalesce(sum(hours) FILTER (is_staffed), 0) AS labour_hours,
    coalesce(sum(hours * hourly_rate_eur), 0) AS labour_cost_eur,
    count(*) FILTER (NOT is_staffed) AS unstaffed_readings
FROM shares
GROUP BY ALL
