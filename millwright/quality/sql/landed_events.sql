SELECT
    texts[1] AS event_id, texts[2] AS factory_id, texts[3] AS line_id,
    texts[4] AS maintenance_type, texts[5] AS reason, texts[6] AS start_time, texts[7] AS end_time,
    ints[8] AS downtime_min, texts[9] AS technician_id, texts[10] AS parts_used,
    doubles[11] AS cost_eur, texts[12] AS outcome, texts[13] AS next_due_date
FROM split_lines
WHERE feed = 'events' AND line_no <> 1
