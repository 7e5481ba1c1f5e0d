-- Every value of the nine tables on a row of its own, as text.
SELECT table_name, column_name, row_id AS id, cell
FROM (
    SELECT 'patient' AS table_name, id::VARCHAR AS row_id, COLUMNS(*)::VARCHAR FROM patient
    UNION ALL BY NAME SELECT 'practitioner' AS table_name, id AS row_id, COLUMNS(*)::VARCHAR FROM practitioner
    UNION ALL BY NAME SELECT 'encounter' AS table_name, id AS row_id, COLUMNS(*)::VARCHAR FROM encounter
    UNION ALL BY NAME SELECT 'observation' AS table_name, id AS row_id, COLUMNS(*)::VARCHAR FROM observation
    UNION ALL BY NAME SELECT 'medication_request' AS table_name, id AS row_id, COLUMNS(*)::VARCHAR
                      FROM medication_request
    UNION ALL BY NAME SELECT 'person' AS table_name, id AS row_id, COLUMNS(*)::VARCHAR FROM person
    UNION ALL BY NAME SELECT 'task' AS table_name, id AS row_id, COLUMNS(*)::VARCHAR FROM task
    UNION ALL BY NAME SELECT 'task_assignment' AS table_name, id AS row_id, COLUMNS(*)::VARCHAR FROM task_assignment
    UNION ALL BY NAME SELECT 'task_occurrence' AS table_name, id AS row_id, COLUMNS(*)::VARCHAR FROM task_occurrence
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id))))
