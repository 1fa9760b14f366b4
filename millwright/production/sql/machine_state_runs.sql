WITH marked AS (
    SELECT
        *,
        row_number() OVER in_order AS position,
        position = 1 OR machine_state_norm IS DISTINCT FROM lag(machine_state_norm) OVER in_order
            AS opens
    FROM clean_readings
    WINDOW in_order AS (
        PARTITION BY factory_id, line_id ORDER BY timestamp_ts, order_id, product_id
    )
),
runs AS (
    SELECT
        factory_id, line_id, run_no, machine_state_norm,
        min(timestamp_ts) AS first_ts,
        max(timestamp_ts) AS last_ts,
        count(*) AS reading_count
    FROM (
        SELECT
            *,
            count(*) FILTER (opens) OVER (PARTITION BY factory_id, line_id ORDER BY position)
                AS run_no
        FROM marked
    )
    GROUP BY ALL
)
SELECT
    *,
    (
        epoch_us(lead(first_ts) OVER (PARTITION BY factory_id, line_id ORDER BY run_no))
        - epoch_us(first_ts)
    ) / 1e6 AS duration_s
FROM runs
