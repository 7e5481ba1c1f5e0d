-- Whole-number division gives exact hundredths, with halves going up.
SELECT ((200 * visits + patients) // nullif(2 * patients, 0) * 0.01)::DECIMAL(20, 2) AS avg_encounters_per_patient
FROM (SELECT count(patient_id) AS visits, (SELECT count(*) FROM patient) AS patients FROM encounter)
