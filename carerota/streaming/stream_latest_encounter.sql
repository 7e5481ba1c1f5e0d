SELECT patient_id, id AS encounter_id, encounter_date, status, count(*) OVER (PARTITION BY patient_id) AS encounters
FROM {{dated_visits}}
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY encounter_date DESC, id) = 1
