WITH merged AS (
    SELECT patient_id,
           first_value(id) OVER (PARTITION BY group_id ORDER BY created_at NULLS LAST, id) AS survivor_id
    FROM {{duplicate_patient_groups}} JOIN patient ON id = patient_id
), moved AS (
    SELECT survivor_id AS patient_id, kind
    FROM (
        SELECT patient_id, 'encounter' AS kind FROM encounter
        UNION ALL SELECT patient_id, 'observation' FROM observation
        UNION ALL SELECT patient_id, 'prescription' FROM medication_request
    ) JOIN merged USING (patient_id)
)
SELECT patient_id, survivor_id,
       count(*) FILTER (kind = 'encounter') AS encounters,
       count(*) FILTER (kind = 'observation') AS observations,
       count(*) FILTER (kind = 'prescription') AS prescriptions
FROM merged LEFT JOIN moved USING (patient_id)
GROUP BY ALL
