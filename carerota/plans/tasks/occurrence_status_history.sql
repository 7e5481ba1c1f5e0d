SELECT *, lead(valid_from) OVER (PARTITION BY occurrence_id ORDER BY valid_from, update_id) AS valid_to
FROM (
    SELECT update_id, occurrence_id,
           lag(u.status, 1, o.status) OVER (PARTITION BY o.id ORDER BY changed_at, update_id) AS old_status,
           u.status AS new_status, changed_at AS valid_from
    FROM {{valid_updates}} u JOIN task_occurrence o ON o.id = occurrence_id
    WHERE u.status IS NOT NULL
)
WHERE old_status IS DISTINCT FROM new_status
