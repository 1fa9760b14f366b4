SELECT
    factory_id, line_id,
    date_trunc('hour', timestamp_ts) AS hour_start,
    count(*) AS reading_count,
    sum(planned_qty)::BIGINT AS planned_qty,
    sum(produced_qty)::BIGINT AS produced_qty,
    sum(scrap_qty)::BIGINT AS scrap_qty,
    sum(energy_kwh) AS energy_kwh,
    max(vibration_mm_s) AS max_vibration_mm_s
FROM clean_readings
GROUP BY ALL
