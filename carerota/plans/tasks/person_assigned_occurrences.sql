SELECT * EXCLUDE (person_id, assigned_from), rank() OVER (ORDER BY occurrence_date) AS position
FROM {{covering_windows}}
WHERE person_id = 2
