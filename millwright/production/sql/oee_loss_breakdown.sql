SELECT
    factory_id, line_id,
    count(*) AS reading_count,
    sum(r.planned_qty)::BIGINT AS planned_qty,
    sum(r.planned_qty * (1 - availability)) AS availability_loss_qty,
    sum(r.planned_qty * availability * (1 - performance)) AS performance_loss_qty,
    sum(r.planned_qty * availability * performance * (1 - quality)) AS quality_loss_qty,
    sum(r.planned_qty * availability * performance * quality) AS effective_qty
FROM clean_readings AS r
WHERE availability BETWEEN 0 AND 1 AND performance BETWEEN 0 AND 1 AND quality BETWEEN 0 AND 1
GROUP BY ALL
