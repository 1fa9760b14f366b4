-- Valid events with defaults and derived columns. Delivery 1 is the first, 2 the next.
SELECT
    e.* REPLACE (coalesce(downtime_min, 0) AS downtime_min, coalesce(cost_eur, 0) AS cost_eur),
    started.parsed_ts AS start_ts,
    ended.parsed_ts AS end_ts,
    due.parsed_date AS next_due_date_dt,
    lower(trim(maintenance_type, ' ')) AS maintenance_type_norm,
    lower(trim(reason, ' ')) AS reason_norm,
    lower(trim(outcome, ' ')) AS outcome_norm
FROM (
    SELECT 1 AS delivery, * FROM maintenance_events
    UNION ALL SELECT 2, * FROM event_updates
) AS e
JOIN parsed_times AS started ON started.raw_text = e.start_time
JOIN parsed_times AS ended ON ended.raw_text = e.end_time
LEFT JOIN parsed_times AS due ON due.raw_text = e.next_due_date
WHERE event_id IS NOT NULL
    AND factory_id IS NOT NULL
    AND line_id IS NOT NULL
    AND started.parsed_ts <= ended.parsed_ts
    AND least(e.downtime_min, e.cost_eur, 0) = 0
