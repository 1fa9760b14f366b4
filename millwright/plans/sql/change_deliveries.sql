-- The deliveries of the roster's change log, numbered from 1, after a version 0 without any.
SELECT row_number() OVER (ORDER BY arrived_at NULLS FIRST) - 1 AS version, arrived_at
FROM (SELECT arrived_at FROM roster_changes UNION SELECT NULL)
