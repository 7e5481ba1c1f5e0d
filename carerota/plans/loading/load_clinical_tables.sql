WITH given AS (
    SELECT DISTINCT 'patient' AS table_name, [identifier, name] AS required, * FROM patient
    UNION ALL BY NAME SELECT DISTINCT 'practitioner' AS table_name, [identifier, name] AS required, * FROM practitioner
    UNION ALL BY NAME SELECT DISTINCT 'encounter' AS table_name, [patient_id, status] AS required, * FROM encounter
    UNION ALL BY NAME SELECT DISTINCT 'observation' AS table_name, [patient_id, type, value] AS required, *
                      FROM observation
    UNION ALL BY NAME SELECT DISTINCT 'medication_request' AS table_name,
                                      [patient_id, practitioner_id, medication_name, status] AS required, *
                      FROM medication_request
), checked AS (
    SELECT table_name, id, patient_id, practitioner_id, encounter_id,
           CASE WHEN list_count(required) < len(required) THEN 'not_null'
                WHEN NOT list_bool_and([regexp_full_match(key, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
                                        FOR key IN [id, patient_id, practitioner_id, encounter_id]]) THEN 'uuid'
                WHEN length(rtrim(gender, ' ')) > 10 OR length(rtrim(status, ' ')) > 50 OR length(rtrim(unit, ' ')) > 50
                     OR list_max([length(rtrim(text, ' ')) FOR text IN
                                  [identifier, name, telecom, specialty, type, value, medication_name, dosage]]) > 255
                    THEN 'length'
                WHEN count(*) OVER (PARTITION BY table_name, id) > 1 THEN 'primary_key'
                WHEN count(identifier) OVER (PARTITION BY table_name, identifier) > 1 THEN 'unique' END AS rule
    FROM given
), with_people AS (
    SELECT * REPLACE (
        CASE WHEN rule IS NOT NULL THEN rule
             WHEN patient_id IS NOT NULL
                  AND patient_id NOT IN (SELECT id FROM checked WHERE table_name = 'patient' AND rule IS NULL)
                 THEN 'foreign_key'
             WHEN practitioner_id IS NOT NULL
                  AND practitioner_id NOT IN (SELECT id FROM checked WHERE table_name = 'practitioner' AND rule IS NULL)
                 THEN 'foreign_key' END AS rule)
    FROM checked
), decided AS (
    SELECT table_name,
           CASE WHEN rule IS NOT NULL THEN rule
                WHEN encounter_id IS NOT NULL
                     AND encounter_id NOT IN (SELECT id FROM with_people
                                              WHERE table_name = 'encounter' AND rule IS NULL)
                    THEN 'foreign_key'
                ELSE 'loaded' END AS outcome
    FROM with_people
)
SELECT table_name, outcome, count(*) AS row_count FROM decided GROUP BY ALL
