SELECT patient_id, encounter_date, status
FROM encounter
WHERE patient_id IS NOT NULL
QUALIFY encounter_date = max(encounter_date) OVER (PARTITION BY patient_id)
