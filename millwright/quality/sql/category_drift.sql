WITH counts AS (
    SELECT
        table_name, column_name, normalized_value,
        count(*) FILTER (delivery = 1) AS known_count,
        count(*) FILTER (delivery = 2) AS new_count
    FROM category_cells
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        known_count / nullif(sum(known_count) OVER same_column, 0) AS known_share,
        new_count / nullif(sum(new_count) OVER same_column, 0) AS new_share
    FROM counts
    WINDOW same_column AS (PARTITION BY table_name, column_name)
)
SELECT
    table_name, column_name,
    sum(known_count)::BIGINT AS known_rows,
    sum(new_count)::BIGINT AS new_rows,
    sum(if(known_count = 0, new_count, 0))::BIGINT AS unseen_rows,
    sum(abs(new_share - known_share)) / 2 AS shifted_share
FROM shares
GROUP BY ALL
