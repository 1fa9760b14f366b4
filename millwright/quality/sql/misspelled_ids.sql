WITH ids (table_name, factory_id, line_id, operator_id) AS (
    SELECT 'production_readings', factory_id, line_id, operator_id FROM production_readings
    UNION ALL SELECT 'maintenance_events', factory_id, line_id, NULL FROM maintenance_events
    UNION ALL SELECT 'operator_roster', factory_id, NULL, operator_id FROM operator_roster
),
uses AS (
    SELECT table_name, column_name, raw_id, count(*) AS row_count
    FROM ids UNPIVOT (raw_id FOR column_name IN (factory_id, line_id, operator_id))
    GROUP BY ALL
),
spellings AS (
    SELECT *, sum(row_count) OVER (PARTITION BY column_name, raw_id)::BIGINT AS all_rows FROM uses
)
SELECT
    table_name, column_name, raw_id, row_count,
    first(raw_id) OVER family AS usual_id,
    first(all_rows) OVER family AS usual_rows
FROM spellings
WINDOW family AS (PARTITION BY column_name, lower(trim(raw_id, ' ')) ORDER BY all_rows DESC, raw_id)
QUALIFY raw_id <> usual_id
