-- The five maintenance KPIs, in Spark SQL. Rows that lack a cost or a downtime are left out.
-- The casts fix the result's types, whatever types were inferred from a CSV source.
-- Fractions of a minute count everywhere; only the total is cut to whole minutes.
WITH typed AS (
    SELECT
        try_cast(cost_eur AS DOUBLE) AS cost,
        try_cast(downtime_min AS DOUBLE) AS downtime,
        string(reason) <=> 'Unplanned Breakdown' AS is_breakdown
    FROM IDENTIFIER(:events)
)
SELECT
    sum(cost) AS total_maintenance_cost,
    try_cast(sum(downtime) AS BIGINT) AS total_downtime_minutes,
    count(*) AS total_maintenance_events,
    sum(int(is_breakdown)) AS unplanned_breakdowns,
    avg(downtime) AS avg_downtime_per_event
FROM typed
WHERE downtime >= 0 AND cost >= 0
