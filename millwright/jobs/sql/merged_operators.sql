SELECT * EXCLUDE (delivery, place)
FROM ranked_operators
WHERE place = 1
QUALIFY row_number() OVER (
    PARTITION BY operator_id ORDER BY hire_date_dt DESC NULLS LAST, delivery DESC
) = 1
