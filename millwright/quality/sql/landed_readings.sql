SELECT
    texts[1] AS timestamp, texts[2] AS factory_id, texts[3] AS line_id, texts[4] AS shift,
    texts[5] AS product_id, texts[6] AS order_id,
    ints[7] AS planned_qty, ints[8] AS produced_qty, ints[9] AS scrap_qty,
    ints[10] AS defects_count, texts[11] AS defect_type, doubles[12] AS cycle_time_s,
    doubles[13] AS oee, doubles[14] AS availability, doubles[15] AS performance,
    doubles[16] AS quality, texts[17] AS machine_state, texts[18] AS downtime_reason,
    texts[19] AS maintenance_type, texts[20] AS maintenance_due_date,
    doubles[21] AS vibration_mm_s, doubles[22] AS temperature_c, doubles[23] AS pressure_bar,
    doubles[24] AS energy_kwh, texts[25] AS operator_id, texts[26] AS workorder_status
FROM split_lines
WHERE feed = 'readings' AND line_no <> 1
