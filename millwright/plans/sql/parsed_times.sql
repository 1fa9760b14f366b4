-- What every time or date text in the raw tables means.
WITH texts AS (
    SELECT unnest([timestamp, maintenance_due_date]) AS raw_text FROM production_readings
    UNION SELECT unnest([timestamp, maintenance_due_date]) FROM reading_updates
    UNION SELECT unnest([start_time, end_time, next_due_date]) FROM maintenance_events
    UNION SELECT unnest([start_time, end_time, next_due_date]) FROM event_updates
    UNION SELECT hire_date FROM operator_roster
    UNION SELECT hire_date FROM roster_updates
    UNION SELECT hire_date FROM roster_changes
),
trimmed AS (
    SELECT raw_text, regexp_replace(raw_text, '^\s+|\s+$', '', 'g') AS bare
    FROM texts
    WHERE raw_text IS NOT NULL
)
SELECT
    raw_text,
    CASE WHEN regexp_full_match(
        bare,
        '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?)?'
    ) THEN
        try_cast(regexp_replace(bare, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        - coalesce(try_cast(regexp_extract(bare, '\+(\d\d:\d\d)$', 1) AS INTERVAL), INTERVAL 0 DAY)
        + coalesce(try_cast(regexp_extract(bare, '-(\d\d:\d\d)$', 1) AS INTERVAL), INTERVAL 0 DAY)
    END AS parsed_ts,
    CASE WHEN regexp_matches(bare, '^\d{4}-\d\d-\d\d($|[ T])') THEN
        try_cast(bare[:10] AS DATE)
    END AS parsed_date
FROM trimmed
