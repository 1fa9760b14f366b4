WITH instants AS (
    SELECT DISTINCT factory_id, unnest([start_ts, end_ts]) AS step_start FROM clean_events
),
steps AS (
    SELECT *, lead(step_start) OVER (PARTITION BY factory_id ORDER BY step_start) AS step_end
    FROM instants
),
down AS (
    SELECT
        s.factory_id, step_start,
        epoch_us(step_end) - epoch_us(step_start) AS length_us,
        count(DISTINCT line_id) AS lines_down
    FROM steps AS s
    JOIN clean_events AS e
        ON e.factory_id = s.factory_id AND e.start_ts <= step_start AND step_end <= e.end_ts
    GROUP BY ALL
)
SELECT
    factory_id,
    max(lines_down) AS peak_lines_down,
    sum(length_us) / 1e6 AS any_down_s,
    sum(if(lines_down > 1, length_us, 0)) / 1e6 AS several_down_s
FROM down
GROUP BY ALL
