WITH request AS (
    SELECT *,
           table_name = 'patient' AND NOT json_exists(fields, '$.active') AS no_active,
           table_name = 'task' AND NOT json_exists(fields, '$.recurrence') AS no_recurrence,
           table_name = 'encounter' AND NOT json_exists(fields, '$.encounter_date') AS no_date,
           NOT json_exists(fields, '$.created_at') AS no_created_at
    FROM {{parsed_requests}}
    WHERE outcome = 'readable'
)
SELECT request_id, table_name,
       CASE WHEN no_active THEN true WHEN table_name = 'patient' THEN (fields ->> 'active')::BOOLEAN END AS active,
       CASE WHEN no_recurrence THEN 'none' WHEN table_name = 'task' THEN fields ->> 'recurrence' END AS recurrence,
       CASE WHEN no_date THEN TIMESTAMP '2026-01-01'
            WHEN table_name = 'encounter' THEN (fields ->> 'encounter_date')::TIMESTAMP END AS encounter_date,
       CASE WHEN no_created_at THEN TIMESTAMP '2026-01-01' ELSE (fields ->> 'created_at')::TIMESTAMP END AS created_at,
       no_active::INT + no_recurrence::INT + no_date::INT + no_created_at::INT AS defaults_used
FROM request
