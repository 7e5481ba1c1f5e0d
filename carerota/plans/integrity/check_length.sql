SELECT table_name, column_name, id,
       CASE WHEN column_name = 'gender' THEN 10
            WHEN column_name IN ('status', 'unit') AND table_name <> 'task_occurrence' THEN 50
            WHEN column_name IN ('identifier', 'name', 'telecom', 'specialty', 'type', 'value', 'medication_name',
                                 'dosage', 'full_name', 'title', 'description') THEN 255
       END AS max_length,
       max(length(rtrim(cell, ' ')))::INT AS text_length
FROM {{table_cells}}
GROUP BY table_name, column_name, id
HAVING text_length > max_length
