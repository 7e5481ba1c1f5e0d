SELECT *, lead(valid_from) OVER (PARTITION BY occurrence_id ORDER BY valid_from, update_id) AS valid_to
FROM (
    SELECT update_id, occurrence_id,
           lag(u.assigned_person_id, 1, o.assigned_person_id)
               OVER (PARTITION BY o.id ORDER BY changed_at, update_id) AS old_assigned_person_id,
           u.assigned_person_id AS new_assigned_person_id, changed_at AS valid_from
    FROM {{valid_updates}} u JOIN task_occurrence o ON o.id = occurrence_id
    WHERE u.assigned_person_id IS NOT NULL
)
WHERE old_assigned_person_id IS DISTINCT FROM new_assigned_person_id
