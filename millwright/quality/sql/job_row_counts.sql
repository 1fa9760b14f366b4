WITH counts (dataset, input_rows, valid_rows, output_rows) AS (
    SELECT 'readings',
        (SELECT count(*) FROM production_readings),
        (SELECT count(*) FROM valid_readings WHERE delivery = 1),
        (SELECT count(*) FROM clean_readings)
    UNION ALL SELECT 'events',
        (SELECT count(*) FROM maintenance_events),
        (SELECT count(*) FROM valid_events WHERE delivery = 1),
        (SELECT count(*) FROM clean_events)
    UNION ALL SELECT 'operators',
        (SELECT count(*) FROM operator_roster),
        (SELECT count(operator_id) FROM operator_roster),
        (SELECT count(*) FROM clean_operators)
    UNION ALL SELECT 'fact',
        (SELECT count(*) FROM clean_readings),
        (SELECT count(*) FROM clean_readings),
        (SELECT count(*) FROM fact_table)
)
SELECT
    dataset, input_rows,
    input_rows - valid_rows AS invalid_rows,
    valid_rows - output_rows AS duplicate_rows,
    output_rows
FROM counts
