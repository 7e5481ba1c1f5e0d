SELECT patient_id, count(*) AS encounter_counts
FROM encounter
WHERE patient_id IS NOT NULL AND practitioner_id IS NOT NULL
GROUP BY patient_id
HAVING encounter_counts >= 2
