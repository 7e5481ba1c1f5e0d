SELECT DISTINCT table_name, column_name, id, parent_id AS missing_id
FROM {{foreign_key_values}}
WHERE NOT found
