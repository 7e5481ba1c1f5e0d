-- Each distinct request with its outcome, and with its payload as `fields` if that is readable.
WITH request AS (
    SELECT DISTINCT request_id, table_name,
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS body
    FROM insert_request
), declared (table_name, column_name) AS (
    SELECT 'patient', unnest(['id', 'identifier', 'name', 'gender', 'birth_date', 'address', 'telecom',
                              'active', 'created_at'])
    UNION ALL
    SELECT 'encounter', unnest(['id', 'patient_id', 'practitioner_id', 'status', 'encounter_date',
                                'reason', 'created_at'])
    UNION ALL
    SELECT 'task', unnest(['id', 'title', 'description', 'start_date', 'recurrence', 'recurrence_count',
                           'recurrence_end_date', 'created_at'])
), field AS (
    SELECT request.*, column_name, json_type(body, '$.' || column_name) AS kind, body ->> column_name AS text,
           CASE WHEN kind IS NULL OR kind = 'NULL' THEN true
                WHEN column_name = 'active' THEN kind = 'BOOLEAN'
                WHEN column_name = 'recurrence_count' THEN kind LIKE '%BIGINT' AND try_cast(text AS INT) IS NOT NULL
                WHEN column_name = 'id' AND table_name = 'task'
                    THEN kind LIKE '%BIGINT' AND try_cast(text AS BIGINT) IS NOT NULL
                WHEN column_name IN ('encounter_date', 'created_at')
                    THEN strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM text
                WHEN ends_with(column_name, '_date')
                    THEN strftime(try_cast(text AS DATE), '%Y-%m-%d') IS NOT DISTINCT FROM text
                ELSE kind = 'VARCHAR' END AS fits
    FROM request LEFT JOIN declared USING (table_name)
)
SELECT request_id, table_name,
       CASE WHEN count(column_name) = 0 THEN 'unknown_table' WHEN body IS NULL THEN 'malformed'
            WHEN bool_and(fits) THEN 'readable' ELSE 'bad_value' END AS outcome,
       CASE WHEN outcome = 'readable' THEN count(kind)::INT END AS fields_given,
       CASE WHEN outcome = 'readable' THEN body END AS fields
FROM field
GROUP BY request_id, table_name, body
