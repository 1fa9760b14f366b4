WITH RECURSIVE postings AS (
    SELECT DISTINCT {'factory_id': factory_id, 'line_id': line_id} AS line, operator_id
    FROM clean_readings
),
links AS (
    SELECT DISTINCT a.line, b.line AS neighbour
    FROM postings AS a
    JOIN postings AS b USING (operator_id)
),
reachable AS (
    SELECT DISTINCT line, line AS reached FROM postings
    UNION
    SELECT r.line, l.neighbour FROM reachable AS r JOIN links AS l ON l.line = r.reached
),
members AS (SELECT line, min(reached) AS pool, count(*) AS pool_lines FROM reachable GROUP BY line),
staff AS (
    SELECT pool, count(DISTINCT operator_id) AS pool_operators
    FROM members
    JOIN postings USING (line)
    GROUP BY pool
)
SELECT
    line.factory_id, line.line_id,
    pool.factory_id AS pool_factory_id,
    pool.line_id AS pool_line_id,
    pool_lines, pool_operators
FROM members
JOIN staff USING (pool)
