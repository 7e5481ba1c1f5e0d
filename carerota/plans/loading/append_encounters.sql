WITH submitted AS (
    SELECT request_id, encounter_date, json_exists(fields, '$.id') AS has_id, fields ->> 'id' AS id,
           fields ->> 'patient_id' AS patient_id, fields ->> 'practitioner_id' AS practitioner_id,
           fields ->> 'status' AS status
    FROM {{parsed_requests}} JOIN {{apply_defaults}} USING (request_id, table_name)
    WHERE table_name = 'encounter'
), checked AS (
    SELECT *,
           CASE WHEN (has_id AND id IS NULL) OR patient_id IS NULL OR status IS NULL THEN 'not_null'
                WHEN NOT list_bool_and([regexp_full_match(key, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
                                        FOR key IN [id, patient_id, practitioner_id]]) THEN 'uuid'
                WHEN length(rtrim(status, ' ')) > 50 THEN 'length'
                WHEN patient_id NOT IN (SELECT id FROM patient) THEN 'foreign_key'
                WHEN practitioner_id IS NOT NULL AND practitioner_id NOT IN (SELECT id FROM practitioner)
                    THEN 'foreign_key'
                WHEN id IN (SELECT id FROM encounter) THEN 'primary_key' END AS fault
    FROM submitted
)
SELECT request_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN EXISTS (FROM checked earlier
                         WHERE earlier.id = c.id AND earlier.fault IS NULL AND earlier.request_id < c.request_id)
                THEN 'primary_key'
            ELSE 'inserted' END AS outcome,
       patient_id, encounter_date
FROM checked c
