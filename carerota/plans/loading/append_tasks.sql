WITH submitted AS (
    SELECT request_id, recurrence, fields, fields ->> 'title' AS title,
           json_exists(fields, '$.id') AS has_id, (fields ->> 'id')::BIGINT AS given_id
    FROM {{parsed_requests}} JOIN {{apply_defaults}} USING (request_id, table_name)
    WHERE table_name = 'task'
), checked AS (
    SELECT *,
           CASE WHEN has_id THEN given_id
                ELSE coalesce(greatest((SELECT max(id) FROM task), max(given_id) OVER ()), 0)
                     + row_number() OVER (PARTITION BY has_id ORDER BY request_id) END AS new_id,
           CASE WHEN (has_id AND given_id IS NULL) OR title IS NULL OR (fields ->> 'start_date') IS NULL
                     OR recurrence IS NULL THEN 'not_null'
                WHEN length(rtrim(title, ' ')) > 255 OR length(rtrim(fields ->> 'description', ' ')) > 255 THEN 'length'
                WHEN recurrence NOT IN ('none', 'daily', 'weekly', 'monthly') THEN 'enum'
                WHEN given_id IN (SELECT id FROM task) THEN 'primary_key' END AS fault
    FROM submitted
)
SELECT request_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN request_id > min(request_id) OVER (PARTITION BY new_id, fault) THEN 'primary_key'
            ELSE 'inserted' END AS outcome,
       CASE WHEN outcome = 'inserted' THEN new_id END AS id, title, recurrence
FROM checked
