-- Frequent sets grow one code at a time, in code order, inside each basket that holds them.
WITH RECURSIVE items AS (
    SELECT DISTINCT event_id, spare_code, count(DISTINCT event_id) OVER () AS baskets
    FROM spare_mentions
),
grown AS (
    SELECT event_id, [spare_code] AS codes, baskets FROM items
    UNION ALL
    SELECT g.event_id, list_append(g.codes, i.spare_code), g.baskets
    FROM grown AS g
    JOIN items AS i ON i.event_id = g.event_id AND i.spare_code > g.codes[-1]
    QUALIFY count(*) OVER (PARTITION BY g.codes, i.spare_code) >= greatest(5, g.baskets / 100)
)
SELECT
    array_to_string(codes, ',') AS spare_set,
    len(codes)::INTEGER AS set_size,
    count(*) AS basket_count,
    count(*) / baskets AS support
FROM grown
WHERE len(codes) > 1
GROUP BY codes, baskets
