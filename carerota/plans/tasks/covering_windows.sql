-- Every occurrence beside every assignment window that covers its day.
SELECT o.*, w.id AS assignment_id, w.person_id, w.assigned_from
FROM task_assignment w JOIN task_occurrence o USING (task_id)
WHERE w.assigned_from <= o.occurrence_date AND (w.assigned_to IS NULL OR w.assigned_to >= o.occurrence_date)
