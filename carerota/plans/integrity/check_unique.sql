WITH keyed (table_name, id, key) AS (
    SELECT 'patient', id, identifier FROM patient
    UNION ALL SELECT 'practitioner', id, identifier FROM practitioner
    UNION ALL SELECT 'task_occurrence', id::VARCHAR, task_id || ' ' || occurrence_date FROM task_occurrence
    UNION ALL SELECT 'task_assignment', id::VARCHAR,
                     task_id || ' ' || person_id || ' ' || assigned_from || ' ' || assigned_to
              FROM task_assignment
)
SELECT table_name, id, count(key) OVER (PARTITION BY table_name, key) AS group_size
FROM keyed
QUALIFY group_size > 1
