-- The raw events that enter the KPIs.
SELECT *, (reason IS NOT DISTINCT FROM 'Unplanned Breakdown')::INTEGER AS breakdown
FROM maintenance_events
WHERE downtime_min >= 0 AND cost_eur >= 0
