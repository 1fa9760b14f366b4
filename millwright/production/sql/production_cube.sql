SELECT
    grouping(factory_id, shift, operator_team, operator_skill_level)::INTEGER AS rolled_up,
    factory_id, shift, operator_team, operator_skill_level,
    count(*) AS reading_count,
    sum(produced_qty)::BIGINT AS produced_qty,
    sum(scrap_qty)::BIGINT AS scrap_qty,
    sum(is_unplanned_breakdown)::BIGINT AS breakdown_readings,
    sum(scrap_qty) / nullif(sum(produced_qty), 0) AS scrap_rate
FROM fact_table
GROUP BY CUBE (factory_id, shift, operator_team, operator_skill_level)
HAVING count(*) > 0
