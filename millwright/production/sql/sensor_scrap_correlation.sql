SELECT
    factory_id, line_id, sensor,
    count(*) AS pair_count,
    CASE WHEN count(DISTINCT level) > 1 AND count(DISTINCT scrap_qty / produced_qty) > 1
        THEN corr(level, scrap_qty / produced_qty)
    END AS correlation
FROM clean_readings UNPIVOT (level FOR sensor IN (vibration_mm_s, temperature_c, pressure_bar))
WHERE produced_qty > 0 AND isfinite(level)
GROUP BY factory_id, line_id, sensor
