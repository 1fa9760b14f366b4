SELECT
    r.*,
    concat_ws(',',
        if(taken.parsed_ts IS NULL, 'timestamp', NULL),
        if(factory_id IS NULL, 'factory_id', NULL),
        if(line_id IS NULL, 'line_id', NULL),
        if(planned_qty < 0, 'planned_qty', NULL),
        if(produced_qty < 0, 'produced_qty', NULL),
        if(scrap_qty < 0, 'scrap_qty', NULL),
        if(defects_count < 0, 'defects_count', NULL)
    ) AS failed_checks
FROM production_readings AS r
LEFT JOIN parsed_times AS taken ON taken.raw_text = r.timestamp
WHERE failed_checks <> ''
