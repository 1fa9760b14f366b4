WITH limits AS (SELECT unnest([3, 3.5, 4, 4.5, 5]::DOUBLE[]) AS limit_mm_s),
excesses AS (
    SELECT DISTINCT factory_id, line_id, limit_mm_s, timestamp_ts AS raised_at
    FROM clean_readings JOIN limits ON isfinite(vibration_mm_s) AND vibration_mm_s > limit_mm_s
),
alarms AS (
    SELECT *
    FROM excesses
    QUALIFY (raised_at <= INTERVAL 90 MINUTE + lag(raised_at) OVER (
        PARTITION BY factory_id, line_id, limit_mm_s ORDER BY raised_at
    )) IS NOT TRUE
),
breakdowns AS (
    SELECT * FROM clean_events WHERE regexp_matches(reason_norm, 'unplanned|breakdown')
),
warnings AS (
    SELECT a.*, event_id, (epoch_us(start_ts) - epoch_us(raised_at)) / 1e6 AS lead_s
    FROM alarms AS a
    LEFT JOIN breakdowns AS b
        ON a.factory_id = b.factory_id AND a.line_id = b.line_id
        AND start_ts > raised_at AND start_ts <= raised_at + INTERVAL 4 HOUR
),
raised AS (
    SELECT
        factory_id, limit_mm_s,
        count(DISTINCT (line_id, raised_at)) AS alarm_count,
        count(*) FILTER (event_id IS NULL) AS false_alarms
    FROM warnings
    GROUP BY ALL
),
warned AS (
    SELECT factory_id, limit_mm_s, count(lead_s) AS warned_breakdowns, avg(lead_s) AS avg_lead_s
    FROM (SELECT factory_id, limit_mm_s, event_id, max(lead_s) AS lead_s FROM warnings GROUP BY ALL)
    GROUP BY ALL
),
factories AS (
    SELECT factory_id, count(event_id) AS breakdown_count
    FROM (
        SELECT factory_id, event_id FROM breakdowns
        UNION ALL SELECT factory_id, NULL FROM clean_readings
    )
    GROUP BY ALL
)
SELECT
    factory_id, limit_mm_s,
    coalesce(alarm_count, 0) AS alarm_count,
    coalesce(false_alarms, 0) AS false_alarms,
    breakdown_count,
    coalesce(warned_breakdowns, 0) AS warned_breakdowns,
    avg_lead_s
FROM factories
JOIN limits ON true
LEFT JOIN raised USING (factory_id, limit_mm_s)
LEFT JOIN warned USING (factory_id, limit_mm_s)
