SELECT DISTINCT parent_table, parent_id, table_name AS child_table, id AS child_id
FROM {{foreign_key_values}} JOIN {{delete_targets}} USING (parent_table, parent_id)
WHERE found AND column_name NOT IN ('task_id', 'person_id')
