WITH checked AS (
    SELECT
        file_name, line_no, feed, line_text,
        len(texts)::INTEGER AS field_count,
        len(names)::INTEGER AS expected_count,
        nullif(array_to_string(list_filter(names, lambda name, i: texts[i] IS NOT NULL AND
            CASE types[i]
                WHEN 'INTEGER' THEN ints[i] IS NULL
                WHEN 'DOUBLE' THEN doubles[i] IS NULL
                WHEN 'BOOLEAN' THEN booleans[i] IS NULL
                ELSE false
            END
        ), ','), '') AS bad_columns
    FROM split_lines
    JOIN declared_columns USING (feed)
    WHERE line_no <> 1
)
SELECT * FROM checked WHERE field_count <> expected_count OR bad_columns IS NOT NULL
