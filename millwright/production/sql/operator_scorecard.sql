WITH scores AS (
    SELECT
        o.operator_id, o.factory_id, o.team_norm, o.skill_level_norm,
        count(f.timestamp) AS reading_count,
        coalesce(sum(f.produced_qty), 0)::BIGINT AS produced_qty,
        coalesce(sum(f.scrap_qty), 0)::BIGINT AS scrap_qty,
        sum(f.scrap_qty) / nullif(sum(f.produced_qty), 0) AS scrap_rate,
        avg(f.oee) FILTER (f.oee BETWEEN 0 AND 1) AS avg_oee
    FROM clean_operators AS o
    LEFT JOIN fact_table AS f ON f.operator_id = o.operator_id AND f.in_maintenance_window = 0
    GROUP BY ALL
)
SELECT
    *,
    if(scrap_rate IS NULL, NULL, rank() OVER (PARTITION BY factory_id ORDER BY scrap_rate))::INTEGER
        AS scrap_rank
FROM scores
