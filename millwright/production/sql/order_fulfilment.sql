SELECT
    factory_id, order_id,
    min(timestamp_ts) AS first_ts,
    max(timestamp_ts) AS last_ts,
    count(*) AS reading_count,
    sum(planned_qty)::BIGINT AS planned_qty,
    sum(produced_qty)::BIGINT AS produced_qty,
    sum(greatest(produced_qty - scrap_qty, 0))::BIGINT AS good_qty,
    good_qty / nullif(sum(planned_qty), 0) AS attainment,
    first(workorder_status_norm ORDER BY timestamp_ts DESC, workorder_status_norm)
        FILTER (workorder_status_norm <> '') AS last_status
FROM clean_readings
WHERE order_id IS NOT NULL
GROUP BY factory_id, order_id
