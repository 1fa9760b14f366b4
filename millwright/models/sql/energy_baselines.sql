SELECT
    factory_id, line_id,
    count(*) AS reading_count,
    if(count(DISTINCT produced_qty) > 1, regr_intercept(energy_kwh, produced_qty), NULL)
        AS base_kwh,
    if(count(DISTINCT produced_qty) > 1, regr_slope(energy_kwh, produced_qty), NULL)
        AS kwh_per_unit,
    if(
        count(DISTINCT produced_qty) > 1 AND count(DISTINCT energy_kwh) > 1,
        regr_r2(energy_kwh, produced_qty),
        NULL
    ) AS r_squared
FROM clean_readings
WHERE isfinite(energy_kwh) AND energy_kwh > 0
GROUP BY factory_id, line_id
