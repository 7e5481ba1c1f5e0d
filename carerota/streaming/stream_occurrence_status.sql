SELECT o.id, o.status, o.assigned_person_id, o.completed_at, max(changed_at) AS last_changed_at
FROM {{apply_occurrence_updates}} o JOIN {{valid_updates}} ON occurrence_id = o.id
GROUP BY ALL
