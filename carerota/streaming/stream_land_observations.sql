SELECT DISTINCT id, patient_id, recorded_at,
       CASE WHEN patient_id IS NULL OR type IS NULL OR value IS NULL THEN 'not_null'
            WHEN NOT list_bool_and([regexp_full_match(key, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
                                    FOR key IN [id, patient_id, encounter_id]]) THEN 'uuid'
            WHEN length(rtrim(type, ' ')) > 255 OR length(rtrim(value, ' ')) > 255 OR length(rtrim(unit, ' ')) > 50
                THEN 'length'
            WHEN patient_id NOT IN (SELECT id FROM patient) THEN 'foreign_key'
            WHEN encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT id FROM encounter) THEN 'foreign_key'
            ELSE 'loaded' END AS outcome
FROM observation
