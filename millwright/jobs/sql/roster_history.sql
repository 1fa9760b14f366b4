WITH records AS (
    SELECT *
    FROM ranked_operators
    WHERE hire_date_dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY operator_id, hire_date_dt ORDER BY delivery DESC, place
    ) = 1
)
SELECT
    operator_id,
    hire_date_dt AS valid_from,
    lead(hire_date_dt) OVER (PARTITION BY operator_id ORDER BY hire_date_dt) AS valid_to,
    valid_to IS NULL AS is_current,
    name_norm, factory_id, team_norm, skill_level_norm, hourly_rate_eur
FROM records
