WITH days AS (
    SELECT
        *,
        unnest(generate_series(outage_start::DATE::TIMESTAMP, outage_end, INTERVAL 1 DAY))
            AS midnight
    FROM merged_spans
),
parts AS (
    SELECT
        *,
        epoch_us(least(outage_end, midnight + INTERVAL 1 DAY))
            - epoch_us(greatest(outage_start, midnight)) AS covered_us
    FROM days
)
SELECT
    factory_id, line_id,
    midnight::DATE AS work_date,
    sum(covered_us) FILTER (scope = 'any') / 1e6 AS maintenance_s,
    coalesce(sum(covered_us) FILTER (scope = 'breakdown'), 0) / 1e6 AS breakdown_s,
    (86400 - maintenance_s) / 86400 AS availability
FROM parts
WHERE covered_us > 0
GROUP BY factory_id, line_id, midnight
