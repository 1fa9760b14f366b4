WITH spells AS (
    SELECT
        e.outcome_norm,
        (
            epoch_us(coalesce(n.start_ts, (SELECT max(end_ts) FROM clean_events)))
            - epoch_us(e.end_ts)
        ) // 3600000000 AS spell_hours,
        coalesce(n.is_breakdown, false) AS failed
    FROM clean_events AS e
    LEFT JOIN flagged_events AS n ON n.factory_id = e.factory_id AND n.line_id = e.line_id
        AND n.start_ts > e.end_ts
    QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY n.start_ts, n.is_breakdown DESC) = 1
),
lengths AS (
    SELECT
        outcome_norm, spell_hours,
        sum(count(*)) OVER (PARTITION BY outcome_norm ORDER BY spell_hours DESC)::BIGINT AS at_risk,
        count(*) FILTER (failed) AS failures
    FROM spells
    GROUP BY outcome_norm, spell_hours
)
SELECT
    *,
    product(1 - failures / at_risk) OVER (PARTITION BY outcome_norm ORDER BY spell_hours)
        AS survival
FROM lengths
WHERE failures > 0
