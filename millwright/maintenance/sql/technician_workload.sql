WITH jobs AS (
    SELECT
        *,
        max(end_ts) OVER (
            PARTITION BY technician_id ORDER BY start_ts, event_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS busy_until,
        (
            SELECT count(*)
            FROM clean_events AS other
            WHERE other.technician_id = e.technician_id
                AND other.start_ts <= e.start_ts AND e.start_ts < other.end_ts
        ) AS jobs_at_start
    FROM clean_events AS e
    WHERE technician_id IS NOT NULL
)
SELECT
    technician_id,
    count(*) AS event_count,
    count(DISTINCT (factory_id, line_id)) AS line_count,
    sum(epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS booked_s,
    sum(greatest(epoch_us(end_ts) - epoch_us(greatest(start_ts, busy_until)), 0)) / 1e6 AS busy_s,
    max(jobs_at_start) AS peak_jobs
FROM jobs
GROUP BY ALL
