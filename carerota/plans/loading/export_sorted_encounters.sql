SELECT id, patient_id, encounter_date, status,
       row_number() OVER (ORDER BY patient_id NULLS LAST, encounter_date DESC NULLS FIRST, id) AS position
FROM encounter
