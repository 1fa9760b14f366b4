-- Clean events, marked as breakdown or not.
SELECT *, coalesce(regexp_matches(reason_norm, 'unplanned|breakdown'), false) AS is_breakdown
FROM clean_events
