-- The distinct updates that are not refused.
SELECT DISTINCT *
FROM occurrence_update
WHERE occurrence_id IN (SELECT id FROM task_occurrence)
  AND (status IS NULL OR status IN ('Not Started', 'In Progress', 'Completed'))
  AND (assigned_person_id IS NULL OR assigned_person_id IN (SELECT id FROM person))
