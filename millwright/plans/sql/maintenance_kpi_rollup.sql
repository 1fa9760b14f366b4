SELECT
    (3 - bit_count(grouping(factory_id, line_id, maintenance_type_norm)))::INTEGER AS depth,
    factory_id, line_id, maintenance_type_norm,
    sum(cost_eur) AS total_maintenance_cost,
    sum(downtime_min)::BIGINT AS total_downtime_minutes,
    count(*) AS total_maintenance_events,
    sum(breakdown)::BIGINT AS unplanned_breakdowns,
    avg(downtime_min) AS avg_downtime_per_event
FROM (SELECT *, lower(trim(maintenance_type, ' ')) AS maintenance_type_norm FROM countable_events)
GROUP BY ROLLUP (factory_id, line_id, maintenance_type_norm)
