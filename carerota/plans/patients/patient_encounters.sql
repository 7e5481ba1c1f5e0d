SELECT id, patient_id, status, encounter_date,
       rank() OVER (ORDER BY encounter_date NULLS LAST) AS position
FROM encounter
WHERE patient_id = '00000000-0000-4000-8000-000000000001'
