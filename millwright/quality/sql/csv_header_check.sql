WITH files AS (
    SELECT feed, file_name,
        count(*) FILTER (line_no <> 1 AND trim(line_text, ' ') <> '') AS data_lines
    FROM csv_lines
    GROUP BY ALL
),
compared AS (
    SELECT
        f.*, d.names, h.texts,
        list_filter(
            generate_series(1, greatest(len(d.names), len(h.texts))),
            lambda i: NOT coalesce(d.names[i] = lower(h.texts[i]), false)
        )[1] AS mismatch
    FROM files AS f
    JOIN declared_columns AS d USING (feed)
    LEFT JOIN split_lines AS h ON h.feed = f.feed AND h.file_name = f.file_name AND h.line_no = 1
)
SELECT
    feed, file_name,
    mismatch IS NULL AS header_ok,
    mismatch::INTEGER AS mismatch_position,
    names[mismatch] AS expected_name,
    texts[mismatch] AS found_name,
    data_lines
FROM compared
