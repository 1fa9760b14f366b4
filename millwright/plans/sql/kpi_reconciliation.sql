WITH raw_side AS (
    SELECT factory_id, count(*) AS n, sum(breakdown) AS breakdowns,
        sum(downtime_min) AS downtime, sum(cost_eur) AS cost
    FROM countable_events
    GROUP BY ALL
),
clean_side AS (
    SELECT factory_id, count(*) AS n, count(*) FILTER (is_breakdown) AS breakdowns,
        sum(downtime_min) AS downtime, sum(cost_eur) AS cost
    FROM flagged_events
    GROUP BY ALL
)
SELECT
    coalesce(r.factory_id, c.factory_id) AS factory_id,
    coalesce(r.n, 0) AS raw_events,
    coalesce(c.n, 0) AS clean_events,
    coalesce(r.breakdowns, 0)::BIGINT AS raw_breakdowns,
    coalesce(c.breakdowns, 0) AS clean_breakdowns,
    coalesce(r.downtime, 0)::BIGINT AS raw_downtime_min,
    coalesce(c.downtime, 0)::BIGINT AS clean_downtime_min,
    coalesce(r.cost, 0) AS raw_cost_eur,
    coalesce(c.cost, 0) AS clean_cost_eur
FROM raw_side AS r
FULL JOIN clean_side AS c ON c.factory_id = r.factory_id
