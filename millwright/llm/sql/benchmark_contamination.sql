WITH texts AS (
    SELECT
        doc_id, item_id,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
lengths AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE doc_id IS NULL AND size > 0
),
phrases AS (
    SELECT
        doc_id, item_id, size,
        unnest(range(1, len(words) - size + 2)) AS start,
        unnest([
            array_to_string(words[n:n + size - 1], ' ') FOR n IN range(1, len(words) - size + 2)
        ]) AS phrase
    FROM texts JOIN lengths ON doc_id IS NOT NULL OR size = least(len(words), 13)
),
hit_words AS (
    SELECT d.doc_id, i.item_id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS word
    FROM phrases AS d JOIN phrases AS i USING (phrase)
    WHERE i.doc_id IS NULL
)
SELECT
    doc_id, n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hit_words USING (doc_id)
GROUP BY doc_id, n_words
