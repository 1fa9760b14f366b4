WITH measured AS (
    SELECT
        factory_id, line_id,
        date_trunc('hour', timestamp_ts) AS source_hour,
        count(*) AS readings,
        avg(vibration_mm_s) FILTER (isfinite(vibration_mm_s)) AS vibration,
        avg(temperature_c) FILTER (isfinite(temperature_c)) AS temperature,
        avg(pressure_bar) FILTER (isfinite(pressure_bar)) AS pressure
    FROM clean_readings
    GROUP BY ALL
),
carried AS (
    SELECT
        *,
        max(source_hour) OVER (PARTITION BY factory_id, line_id) AS last_hour,
        unnest(range(7)) AS age
    FROM measured
)
SELECT
    factory_id, line_id,
    source_hour + to_hours(age) AS hour_start,
    coalesce(max(readings) FILTER (age = 0), 0) AS reading_count,
    arg_min(vibration, age) FILTER (vibration IS NOT NULL) AS vibration_mm_s,
    arg_min(temperature, age) FILTER (temperature IS NOT NULL) AS temperature_c,
    arg_min(pressure, age) FILTER (pressure IS NOT NULL) AS pressure_bar
FROM carried
WHERE hour_start <= last_hour
GROUP BY factory_id, line_id, hour_start
