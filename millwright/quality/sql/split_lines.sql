-- Headers and data lines with their fields: unquoted, and null where empty.
SELECT
    *,
    list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    ) AS texts,
    list_transform(
        texts, lambda text: if(regexp_full_match(text, '[+-]?\d+'), try_cast(text AS INTEGER), NULL)
    ) AS ints,
    list_transform(
        texts,
        lambda text: if(
            regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
            try_cast(text AS DOUBLE),
            NULL
        )
    ) AS doubles,
    list_transform(
        texts, lambda text: CASE lower(text) WHEN 'true' THEN true WHEN 'false' THEN false END
    ) AS booleans
FROM csv_lines
WHERE line_no = 1 OR trim(line_text, ' ') <> ''
