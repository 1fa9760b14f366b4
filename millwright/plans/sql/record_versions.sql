-- The employment records before any delivery of the change log, as version 0, and after each one.
WITH entries AS (
    SELECT 0 AS version, NULL::BIGINT AS change_id, 'upsert' AS action, *
    FROM ranked_operators
    QUALIFY row_number() OVER (
        PARTITION BY operator_id, hire_date_dt ORDER BY delivery DESC, place
    ) = 1
    UNION ALL BY NAME
    SELECT version, c.*, parsed_date AS hire_date_dt
    FROM roster_changes AS c
    JOIN change_deliveries USING (arrived_at)
    JOIN parsed_times ON raw_text = c.hire_date
    WHERE action IN ('upsert', 'delete')
)
SELECT
    d.version,
    operator_id,
    trim(name, ' ') AS operator_name,
    lower(trim(team, ' ')) AS operator_team,
    lower(trim(skill_level, ' ')) AS operator_skill_level,
    coalesce(reliability_score, 0) AS operator_reliability_score,
    coalesce(hourly_rate_eur, 0) AS operator_hourly_rate_eur,
    factory_id AS operator_factory_id,
    primary_line AS operator_primary_line,
    primary_shift AS operator_primary_shift,
    hire_date_dt AS operator_valid_from
FROM change_deliveries AS d JOIN entries AS e ON e.version <= d.version
WHERE operator_id IS NOT NULL AND hire_date_dt IS NOT NULL
QUALIFY action = 'upsert' AND row_number() OVER (
    PARTITION BY d.version, operator_id, hire_date_dt ORDER BY change_id DESC NULLS LAST
) = 1
