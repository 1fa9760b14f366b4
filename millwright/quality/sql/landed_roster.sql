SELECT
    texts[1] AS operator_id, texts[2] AS name, texts[3] AS factory_id, texts[4] AS primary_line,
    texts[5] AS primary_shift, texts[6] AS skill_level, texts[7] AS certifications,
    texts[8] AS team, texts[9] AS hire_date, booleans[10] AS overtime_eligible,
    doubles[11] AS hourly_rate_eur, doubles[12] AS reliability_score
FROM split_lines
WHERE feed = 'roster' AND line_no <> 1
