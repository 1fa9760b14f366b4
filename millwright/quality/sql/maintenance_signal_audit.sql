WITH facts AS (
    SELECT
        *,
        coalesce(maintenance_type_signal, '') NOT IN ('', 'none') AS signalled,
        maintenance_event_id IS NOT NULL AS logged
    FROM fact_table
)
SELECT
    factory_id, line_id,
    count(*) FILTER (signalled AND logged) AS confirmed_readings,
    count(*) FILTER (signalled AND NOT logged) AS unlogged_readings,
    count(*) FILTER (logged AND NOT signalled) AS unsignalled_readings,
    sum(if(signalled AND NOT logged, greatest(planned_qty - produced_qty, 0), 0))::BIGINT
        AS unlogged_lost_qty
FROM facts
GROUP BY ALL
