SELECT
    e.*,
    concat_ws(',',
        if(event_id IS NULL, 'event_id', NULL),
        if(factory_id IS NULL, 'factory_id', NULL),
        if(line_id IS NULL, 'line_id', NULL),
        if(started.parsed_ts IS NULL, 'start_time', NULL),
        if(ended.parsed_ts IS NULL, 'end_time', NULL),
        if(ended.parsed_ts < started.parsed_ts, 'end_before_start', NULL),
        if(downtime_min < 0, 'downtime_min', NULL),
        if(cost_eur < 0, 'cost_eur', NULL)
    ) AS failed_checks,
    EXISTS (SELECT 1 FROM clean_events AS c WHERE c.event_id = e.event_id) AS has_valid_version
FROM maintenance_events AS e
LEFT JOIN parsed_times AS started ON started.raw_text = e.start_time
LEFT JOIN parsed_times AS ended ON ended.raw_text = e.end_time
WHERE failed_checks <> ''
