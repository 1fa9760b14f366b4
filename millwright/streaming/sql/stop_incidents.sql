WITH stops AS (
    SELECT DISTINCT factory_id, line_id, timestamp_ts
    FROM valid_readings
    WHERE delivery = 1 AND machine_state_norm = 'stopped'
),
marked AS (
    SELECT
        *,
        timestamp_ts > INTERVAL 90 MINUTE
            + lag(timestamp_ts) OVER (PARTITION BY factory_id, line_id ORDER BY timestamp_ts)
            AS opens
    FROM stops
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (opens) OVER (PARTITION BY factory_id, line_id ORDER BY timestamp_ts)
            AS incident_no
    FROM marked
)
SELECT
    factory_id, line_id,
    min(timestamp_ts) AS first_stop,
    max(timestamp_ts) AS last_stop,
    count(*) AS stop_count
FROM numbered
GROUP BY factory_id, line_id, incident_no
