WITH held AS (
    SELECT DISTINCT
        *, lower(trim(unnest(string_split(certifications, ',')), ' ')) AS certification
    FROM (
        SELECT *, count(*) OVER (PARTITION BY factory_id, primary_line, primary_shift) AS crew_size
        FROM clean_operators
    )
)
SELECT
    factory_id, primary_line, primary_shift, certification,
    count(*) AS holder_count,
    count(*) FILTER (overtime_eligible) AS overtime_holders,
    crew_size,
    holder_count / crew_size AS coverage
FROM held
WHERE certification <> ''
GROUP BY factory_id, primary_line, primary_shift, certification, crew_size
