SELECT
    factory_id, line_id,
    count(*) AS reading_count,
    count(*) FILTER (
        least(oee, availability, performance, quality) < 0
        OR greatest(oee, availability, performance, quality) > 1
    ) AS rate_out_of_range,
    count(*) FILTER (abs(oee - availability * performance * quality) > 0.01) AS oee_mismatch,
    count(*) FILTER (scrap_qty > produced_qty) AS scrap_above_output,
    count(*) FILTER (energy_kwh < 0) AS negative_energy,
    count(*) FILTER (temperature_c < -273.15) AS impossible_temperature
FROM clean_readings
GROUP BY ALL
