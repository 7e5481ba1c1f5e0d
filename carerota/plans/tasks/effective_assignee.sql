WITH owner AS (
    SELECT id, first(person_id ORDER BY assigned_from DESC, assignment_id) AS owner_id
    FROM {{covering_windows}}
    WHERE person_id IS NOT NULL
    GROUP BY id
)
SELECT id, task_id, occurrence_date, coalesce(assigned_person_id, owner_id) AS person_id,
       CASE WHEN assigned_person_id IS NOT NULL THEN 'occurrence' WHEN owner_id IS NOT NULL THEN 'assignment'
            ELSE 'none' END AS source
FROM task_occurrence LEFT JOIN owner USING (id)
