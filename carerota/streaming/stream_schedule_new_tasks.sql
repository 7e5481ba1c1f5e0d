-- The submitted tasks stand in for the stored ones.
WITH task AS (
    SELECT request_id AS id, recurrence, (fields ->> 'start_date')::DATE AS start_date,
           (fields ->> 'recurrence_count')::INT AS recurrence_count,
           (fields ->> 'recurrence_end_date')::DATE AS recurrence_end_date
    FROM {{parsed_requests}} JOIN {{apply_defaults}} USING (request_id, table_name)
    WHERE table_name = 'task' AND (fields ->> 'title') IS NOT NULL
)
SELECT task_id AS request_id, occurrence_date, 'Not Started' AS status FROM {{expand_recurrence}}
