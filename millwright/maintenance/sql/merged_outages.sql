SELECT * EXCLUDE (scope) FROM merged_spans WHERE scope = 'any'
