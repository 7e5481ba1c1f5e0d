SELECT patient_id, type, id AS observation_id, value, unit, recorded_at,
       count(*) OVER (PARTITION BY patient_id, type) AS readings
FROM (SELECT DISTINCT * FROM observation)
WHERE patient_id IS NOT NULL AND type IS NOT NULL AND recorded_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id, type ORDER BY recorded_at DESC, id) = 1
