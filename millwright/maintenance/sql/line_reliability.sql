WITH failures AS (
    SELECT
        *,
        lag(outage_end) OVER (PARTITION BY factory_id, line_id ORDER BY outage_start) AS last_end
    FROM merged_spans
    WHERE scope = 'breakdown'
)
SELECT
    factory_id, line_id,
    count(outage_start) AS failure_count,
    avg(outage_s / 60) AS mttr_min,
    avg((epoch_us(outage_start) - epoch_us(last_end)) / 60e6) AS mtbf_min
FROM (SELECT DISTINCT factory_id, line_id FROM clean_events)
LEFT JOIN failures USING (factory_id, line_id)
GROUP BY ALL
