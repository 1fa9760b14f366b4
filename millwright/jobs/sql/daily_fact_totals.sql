SELECT
    timestamp::DATE AS fact_date,
    count(*) AS row_count,
    sum(produced_qty)::BIGINT AS produced_qty,
    sum(scrap_qty)::BIGINT AS scrap_qty,
    count(operator_name) AS operator_rows,
    sum(in_maintenance_window)::BIGINT AS window_rows,
    sum(is_unplanned_breakdown)::BIGINT AS breakdown_rows
FROM fact_table
GROUP BY ALL
