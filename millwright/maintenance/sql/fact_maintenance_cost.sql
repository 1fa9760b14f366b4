WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY maintenance_event_id) AS mention FROM fact_table
),
lines AS (
    SELECT
        factory_id, line_id,
        count(*) AS reading_count,
        sum(in_maintenance_window)::BIGINT AS window_readings,
        sum(produced_qty)::BIGINT AS produced_qty,
        count(DISTINCT maintenance_event_id) AS event_count,
        coalesce(sum(maintenance_downtime_min) FILTER (mention = 1), 0)::BIGINT AS downtime_min,
        coalesce(sum(maintenance_cost_eur) FILTER (mention = 1), 0) AS cost_eur
    FROM numbered
    GROUP BY ALL
)
SELECT *, cost_eur / nullif(produced_qty, 0) AS cost_per_unit FROM lines
