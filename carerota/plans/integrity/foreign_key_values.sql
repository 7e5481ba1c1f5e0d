-- Every non-null foreign key, and whether its parent row exists.
WITH cells AS {{table_cells}}
SELECT c.table_name, c.column_name, c.id, c.cell AS parent_id,
       regexp_extract(c.column_name, '([a-z]+)_id', 1) AS parent_table,
       (parent_table, parent_id) IN (SELECT (table_name, id) FROM cells) AS found
FROM cells c
WHERE ends_with(c.column_name, '_id') AND c.cell IS NOT NULL
