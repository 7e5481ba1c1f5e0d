-- The rows that predict_patient_return scores, with the birth date that its baseline ranks by.
SELECT patient_id, first_seen AS first_date,
       bool_or(encounter_date > first_seen AND encounter_date <= first_seen + to_months(6)) AS returned, birth_date
FROM {{dated_visits}} LEFT JOIN patient ON patient.id = patient_id
WHERE first_seen >= '2025-01-01'
GROUP BY patient_id, first_seen, birth_date
