-- The distinct rows that the delete requests name.
SELECT DISTINCT replace(target, '_id', '') AS parent_table, parent_id
FROM (SELECT COLUMNS(* EXCLUDE (request_id, received_at))::VARCHAR FROM delete_request)
UNPIVOT (parent_id FOR target IN (COLUMNS(*)))
