WITH reasons AS (
    SELECT
        factory_id, downtime_reason_norm,
        count(*) AS reading_count,
        sum(greatest(planned_qty - produced_qty, 0))::BIGINT AS lost_qty
    FROM clean_readings
    WHERE downtime_reason_norm NOT IN ('', 'none')
    GROUP BY ALL
)
SELECT
    factory_id, downtime_reason_norm,
    (row_number() OVER (factory ORDER BY lost_qty DESC, downtime_reason_norm))::INTEGER AS position,
    reading_count, lost_qty,
    lost_qty / nullif(sum(lost_qty) OVER factory, 0) AS loss_share
FROM reasons
WINDOW factory AS (PARTITION BY factory_id)
QUALIFY position <= 5
