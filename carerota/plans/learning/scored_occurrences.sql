-- The rows that predict_occurrence_completion scores.
SELECT id, occurrence_date, status IS NOT DISTINCT FROM 'Completed' AS completed
FROM task_occurrence
WHERE occurrence_date >= '2025-07-01'
