WITH cells (column_name, raw_text) AS (
    SELECT 'timestamp', timestamp FROM production_readings
    UNION ALL SELECT 'maintenance_due_date', maintenance_due_date FROM production_readings
    UNION ALL SELECT 'start_time', start_time FROM maintenance_events
    UNION ALL SELECT 'end_time', end_time FROM maintenance_events
    UNION ALL SELECT 'next_due_date', next_due_date FROM maintenance_events
    UNION ALL SELECT 'hire_date', hire_date FROM operator_roster
)
SELECT column_name, raw_text, parsed_ts, parsed_date, count(*) AS row_count
FROM cells
JOIN parsed_times USING (raw_text)
GROUP BY ALL
