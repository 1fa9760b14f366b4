WITH nearby AS (
    SELECT
        e.event_id, e.maintenance_type_norm, r.produced_qty, r.scrap_qty,
        if(isfinite(r.vibration_mm_s), r.vibration_mm_s, NULL) AS vibration,
        r.timestamp_ts < e.start_ts AS is_before,
        r.timestamp_ts > e.end_ts AS is_after
    FROM clean_events AS e
    LEFT JOIN clean_readings AS r ON r.factory_id = e.factory_id AND r.line_id = e.line_id
        AND r.produced_qty > 0
        AND r.timestamp_ts BETWEEN e.start_ts - INTERVAL 4 HOUR AND e.end_ts + INTERVAL 4 HOUR
)
SELECT
    event_id, maintenance_type_norm,
    count(*) FILTER (is_before) AS readings_before,
    count(*) FILTER (is_after) AS readings_after,
    avg(vibration) FILTER (is_before) AS vibration_before,
    avg(vibration) FILTER (is_after) AS vibration_after,
    sum(scrap_qty) FILTER (is_before) / sum(produced_qty) FILTER (is_before) AS scrap_rate_before,
    sum(scrap_qty) FILTER (is_after) / sum(produced_qty) FILTER (is_after) AS scrap_rate_after
FROM nearby
GROUP BY ALL
