WITH days AS (
    SELECT
        factory_id, line_id,
        timestamp_ts::DATE AS work_date,
        sum(scrap_qty) FILTER (scrap_qty <= produced_qty)
            / sum(produced_qty) FILTER (scrap_qty <= produced_qty) AS scrap_rate,
        count(*) FILTER (scrap_qty > produced_qty) AS impossible_readings
    FROM clean_readings
    WHERE produced_qty > 0
    GROUP BY ALL
),
charts AS (
    SELECT
        factory_id, line_id,
        avg(scrap_rate) AS centre_rate,
        2.66 * avg(abs(scrap_rate - previous_rate)) AS margin
    FROM (
        SELECT
            *,
            lag(scrap_rate) OVER (PARTITION BY factory_id, line_id ORDER BY work_date)
                AS previous_rate
        FROM days
        WHERE scrap_rate IS NOT NULL
    )
    GROUP BY ALL
)
SELECT
    days.*, centre_rate,
    centre_rate + margin AS upper_limit,
    coalesce(margin > 0 AND scrap_rate > upper_limit, false) AS is_alarm
FROM days LEFT JOIN charts USING (factory_id, line_id)
