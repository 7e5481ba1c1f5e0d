WITH gone_task AS (
    SELECT id FROM task INTERSECT SELECT task_id FROM delete_request
), asked_person AS (
    SELECT id FROM person INTERSECT SELECT person_id FROM delete_request
), gone_person AS (
    SELECT id FROM asked_person
    EXCEPT SELECT assigned_person_id FROM task_occurrence ANTI JOIN gone_task ON gone_task.id = task_id
)
SELECT 'task' AS table_name, id, CASE WHEN id IN (FROM gone_task) THEN 'deleted' ELSE 'kept' END AS outcome
FROM task
UNION ALL
SELECT 'person', id,
       CASE WHEN id IN (FROM gone_person) THEN 'deleted' WHEN id IN (FROM asked_person) THEN 'refused' ELSE 'kept' END
FROM person
UNION ALL
SELECT 'task_assignment', id,
       CASE WHEN task_id IN (FROM gone_task) OR person_id IN (FROM gone_person) THEN 'cascaded' ELSE 'kept' END
FROM task_assignment
UNION ALL
SELECT 'task_occurrence', id, CASE WHEN task_id IN (FROM gone_task) THEN 'cascaded' ELSE 'kept' END
FROM task_occurrence
