SELECT
    factory_id, line_id, timestamp::DATE AS work_date, shift,
    count(*) AS reading_count,
    sum(planned_qty)::BIGINT AS planned_qty,
    sum(produced_qty)::BIGINT AS produced_qty,
    sum(scrap_qty)::BIGINT AS scrap_qty,
    sum(in_maintenance_window)::BIGINT AS window_readings,
    sum(is_unplanned_breakdown)::BIGINT AS breakdown_readings,
    avg(oee) FILTER (oee BETWEEN 0 AND 1) AS avg_oee,
    avg(availability) FILTER (availability BETWEEN 0 AND 1) AS avg_availability,
    avg(performance) FILTER (performance BETWEEN 0 AND 1) AS avg_performance,
    avg(quality) FILTER (quality BETWEEN 0 AND 1) AS avg_quality
FROM fact_table
GROUP BY ALL
