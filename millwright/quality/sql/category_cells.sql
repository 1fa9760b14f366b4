-- Every cell of the category columns. Delivery 1 is the first, 2 the next.
WITH r AS (
    SELECT 1 AS delivery, * FROM production_readings UNION ALL SELECT 2, * FROM reading_updates
),
e AS (SELECT 1 AS delivery, * FROM maintenance_events UNION ALL SELECT 2, * FROM event_updates),
o AS (SELECT 1 AS delivery, * FROM operator_roster UNION ALL SELECT 2, * FROM roster_updates),
cells (delivery, table_name, column_name, raw_text) AS (
    SELECT delivery, 'production_readings', column_name, raw_text
    FROM r UNPIVOT INCLUDE NULLS (
        raw_text FOR column_name
        IN (shift, machine_state, downtime_reason, maintenance_type, workorder_status)
    )
    UNION ALL
    SELECT delivery, 'maintenance_events', column_name, raw_text
    FROM e UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (maintenance_type, reason, outcome))
    UNION ALL
    SELECT delivery, 'operator_roster', column_name, raw_text
    FROM o UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (team, skill_level))
)
SELECT *, lower(trim(raw_text, ' ')) AS normalized_value FROM cells
