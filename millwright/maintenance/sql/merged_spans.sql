-- Continuous stretches of all maintenance ('any') and of breakdowns alone ('breakdown').
WITH scoped AS (
    SELECT 'any' AS scope, * FROM flagged_events
    UNION ALL SELECT 'breakdown', * FROM flagged_events WHERE is_breakdown
),
marked AS (
    SELECT
        *,
        coalesce(start_ts > max(end_ts) OVER (
            PARTITION BY scope, factory_id, line_id ORDER BY start_ts, event_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), true) AS opens
    FROM scoped
),
numbered AS (
    SELECT
        *,
        sum(opens::INTEGER) OVER (PARTITION BY scope, factory_id, line_id ORDER BY start_ts)
            AS span_no
    FROM marked
)
SELECT
    scope, factory_id, line_id,
    min(start_ts) AS outage_start,
    max(end_ts) AS outage_end,
    (epoch_us(outage_end) - epoch_us(outage_start)) / 1e6 AS outage_s,
    count(*) AS event_count,
    count(*) FILTER (is_breakdown) AS breakdown_count,
    sum(downtime_min)::BIGINT AS reported_downtime_min,
    sum(cost_eur) AS cost_eur
FROM numbered
GROUP BY scope, factory_id, line_id, span_no
