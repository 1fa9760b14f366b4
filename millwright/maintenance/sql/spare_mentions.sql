-- One row per entry in the spare list of a clean event.
SELECT *
FROM (
    SELECT *, lower(trim(unnest(string_split(parts_used, ',')), ' ')) AS spare_code
    FROM flagged_events
)
WHERE spare_code <> ''
