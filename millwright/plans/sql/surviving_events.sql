-- The one valid event per id that each delivery keeps.
SELECT *
FROM valid_events
QUALIFY row_number() OVER (
    PARTITION BY delivery, event_id
    ORDER BY factory_id, line_id, maintenance_type, reason, start_time, end_time, downtime_min,
        technician_id, parts_used, cost_eur, outcome, next_due_date
) = 1
