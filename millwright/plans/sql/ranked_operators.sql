-- Valid roster records; place 1 is the one that its delivery keeps for that operator.
WITH prepared AS (
    SELECT
        o.* REPLACE (
            coalesce(hourly_rate_eur, 0) AS hourly_rate_eur,
            coalesce(reliability_score, 0) AS reliability_score
        ),
        hired.parsed_date AS hire_date_dt,
        trim(name, ' ') AS name_norm,
        lower(trim(team, ' ')) AS team_norm,
        lower(trim(skill_level, ' ')) AS skill_level_norm
    FROM (
        SELECT 1 AS delivery, * FROM operator_roster
        UNION ALL SELECT 2, * FROM roster_updates
    ) AS o
    LEFT JOIN parsed_times AS hired ON hired.raw_text = o.hire_date
    WHERE operator_id IS NOT NULL
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY delivery, operator_id
        ORDER BY hire_date_dt DESC NULLS LAST, name, factory_id, primary_line, primary_shift,
            skill_level, certifications, team, hire_date, overtime_eligible, hourly_rate_eur,
            reliability_score
    ) AS place
FROM prepared
