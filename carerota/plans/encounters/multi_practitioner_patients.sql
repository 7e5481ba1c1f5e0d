SELECT patient_id
FROM encounter
WHERE patient_id IS NOT NULL
GROUP BY patient_id
HAVING count(DISTINCT practitioner_id) >= 2
