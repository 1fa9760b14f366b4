SELECT
    table_name, column_name, normalized_value,
    count(*) AS row_count,
    count(DISTINCT raw_text) AS spelling_count
FROM category_cells
WHERE delivery = 1
GROUP BY ALL
