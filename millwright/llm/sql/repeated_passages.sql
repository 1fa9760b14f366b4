WITH words AS (
    SELECT doc_id, generate_subscripts(split, 1) AS place, unnest(split) AS word
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS split FROM documents)
),
phrases AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
starts AS (
    SELECT *, count(phrase) OVER (PARTITION BY phrase) > 1 AS recurs FROM phrases
),
judged AS (
    SELECT
        *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_removed
    FROM starts
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
        AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
