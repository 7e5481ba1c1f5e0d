SELECT patient_id, encounter_date, status
FROM encounter
WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY encounter_date DESC NULLS FIRST, id) = 1
