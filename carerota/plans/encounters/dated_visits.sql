-- Every encounter with a patient and a date, beside that patient's first time.
SELECT *, min(encounter_date) OVER (PARTITION BY patient_id) AS first_seen
FROM encounter
WHERE patient_id IS NOT NULL AND encounter_date IS NOT NULL
