SELECT task_id, a.id AS id_a, b.id AS id_b, coalesce(a.person_id = b.person_id, false) AS same_person,
       greatest(a.assigned_from, b.assigned_from) AS overlap_from,
       least(a.assigned_to, b.assigned_to) AS overlap_to
FROM task_assignment a JOIN task_assignment b USING (task_id)
WHERE a.id < b.id AND a.assigned_from IS NOT NULL AND b.assigned_from IS NOT NULL
  AND (overlap_to IS NULL OR overlap_from <= overlap_to)
