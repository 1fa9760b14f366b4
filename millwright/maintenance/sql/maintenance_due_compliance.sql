SELECT
    e.event_id, e.factory_id, e.line_id,
    e.next_due_date_dt AS due_date,
    n.event_id AS next_event_id,
    n.start_ts::DATE AS done_date,
    greatest(coalesce(done_date, latest.day) - due_date, 0)::INTEGER AS days_late,
    CASE
        WHEN done_date IS NOT NULL THEN if(days_late = 0, 'on_time', 'late')
        ELSE if(days_late = 0, 'open', 'overdue')
    END AS status
FROM clean_events AS e
LEFT JOIN (SELECT max(start_ts)::DATE AS day FROM clean_events) AS latest ON true
LEFT JOIN flagged_events AS n ON n.factory_id = e.factory_id AND n.line_id = e.line_id
    AND n.start_ts > e.end_ts AND NOT n.is_breakdown
WHERE e.next_due_date_dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY n.start_ts, n.event_id) = 1
