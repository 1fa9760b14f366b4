WITH fields AS (
    SELECT
        file_name, line_no,
        generate_subscripts(texts, 1)::INTEGER AS position,
        unnest(texts) AS text,
        unnest(ints) AS as_int,
        unnest(doubles) AS as_double,
        unnest(booleans) AS as_boolean
    FROM split_lines
)
SELECT
    h.file_name, h.position,
    h.text AS column_name,
    CASE
        WHEN count(v.text) = 0 THEN 'string'
        WHEN bool_and(v.as_int IS NOT NULL) THEN 'int'
        WHEN bool_and(
            regexp_full_match(v.text, '[+-]?\d+') AND try_cast(v.text AS BIGINT) IS NOT NULL
        ) THEN 'bigint'
        WHEN bool_and(v.as_double IS NOT NULL) THEN 'double'
        WHEN bool_and(
            regexp_full_match(v.text, '\d{4}-\d\d-\d\d') AND try_cast(v.text AS DATE) IS NOT NULL
        ) THEN 'date'
        WHEN bool_and(
            regexp_full_match(
                v.text,
                '\s*\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d'
                    || '(:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?)?\s*'
            )
            AND try_cast(regexp_extract(v.text, '\d{4}-\d\d-\d\d') AS DATE) IS NOT NULL
        ) THEN 'timestamp'
        WHEN bool_and(v.as_boolean IS NOT NULL) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(v.text) AS value_count
FROM fields AS h
LEFT JOIN fields AS v ON v.file_name = h.file_name AND v.position = h.position
    AND v.line_no <> 1 AND v.text IS NOT NULL
WHERE h.line_no = 1
GROUP BY h.file_name, h.position, h.text
