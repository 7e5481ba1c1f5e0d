SELECT o.id, o.task_id, o.occurrence_date,
       coalesce(any_value(u.status ORDER BY changed_at DESC, update_id DESC), o.status) AS status,
       coalesce(any_value(u.assigned_person_id ORDER BY changed_at DESC, update_id DESC),
                o.assigned_person_id) AS assigned_person_id,
       CASE WHEN bool_or(u.status = 'Completed') THEN timezone('UTC', o.occurrence_date::TIMESTAMP)
            ELSE o.completed_at END AS completed_at,
       count(update_id) AS updates_applied
FROM task_occurrence o LEFT JOIN {{valid_updates}} u ON u.occurrence_id = o.id
GROUP BY o.id, o.task_id, o.occurrence_date, o.status, o.assigned_person_id, o.completed_at
