WITH columns_of AS (
    SELECT feed, unnest(names) AS column_name, unnest(types) AS column_type FROM declared_columns
),
cells (feed, column_name, text) AS (
    SELECT 'readings', * FROM (SELECT COLUMNS(*)::VARCHAR FROM production_readings)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'events', * FROM (SELECT COLUMNS(*)::VARCHAR FROM maintenance_events)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'roster', * FROM (SELECT COLUMNS(*)::VARCHAR FROM operator_roster)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
),
typed AS (
    SELECT
        c.*, v.text,
        v.feed IS NOT NULL AS is_row,
        column_type IN ('INTEGER', 'DOUBLE') AS is_numeric,
        if(is_numeric, try_cast(v.text AS DOUBLE), NULL) AS number
    FROM columns_of AS c
    LEFT JOIN cells AS v ON v.feed = c.feed AND v.column_name = c.column_name
)
SELECT
    CASE feed
        WHEN 'readings' THEN 'production_readings'
        WHEN 'events' THEN 'maintenance_events'
        ELSE 'operator_roster'
    END AS table_name,
    column_name,
    count(*) FILTER (is_row) AS row_count,
    count(*) FILTER (is_row AND text IS NULL) AS null_count,
    if(is_numeric, count(DISTINCT number), count(DISTINCT text)) AS distinct_count,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value,
    if(is_numeric, count(*) FILTER (number < 0), NULL) AS negative_count,
    if(column_type = 'VARCHAR', max(length(text)), NULL)::INTEGER AS max_length
FROM typed
GROUP BY feed, column_name, column_type, is_numeric
