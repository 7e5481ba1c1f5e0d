WITH event (patient_id, kind, event_id, event_time) AS (
    SELECT patient_id, 'encounter', id, encounter_date FROM encounter
    UNION SELECT patient_id, 'observation', id, recorded_at FROM observation
    UNION SELECT patient_id, 'medication_request', id, created_at FROM medication_request
)
SELECT patient_id, row_number() OVER history AS position, kind, event_id, event_time,
       lag(event_time) OVER history AS previous_time
FROM event
WHERE patient_id IS NOT NULL AND event_time IS NOT NULL
WINDOW history AS (PARTITION BY patient_id ORDER BY event_time, kind, event_id)
