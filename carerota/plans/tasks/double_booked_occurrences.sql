SELECT id, task_id, occurrence_date, count(DISTINCT person_id) AS people, count(person_id) AS windows,
       assigned_person_id IS NOT NULL AS has_override
FROM {{covering_windows}}
GROUP BY ALL
HAVING people > 1
