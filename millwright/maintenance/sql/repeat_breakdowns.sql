WITH followed AS (
    SELECT
        *,
        EXISTS (
            SELECT 1
            FROM flagged_events AS b
            WHERE b.is_breakdown AND b.factory_id = e.factory_id AND b.line_id = e.line_id
                AND b.start_ts > e.end_ts AND b.start_ts <= e.end_ts + INTERVAL 24 HOUR
        ) AS is_followed
    FROM clean_events AS e
)
SELECT
    maintenance_type_norm, outcome_norm,
    count(*) AS event_count,
    count(*) FILTER (is_followed) AS followed_count,
    followed_count / event_count AS followed_share
FROM followed
GROUP BY maintenance_type_norm, outcome_norm
