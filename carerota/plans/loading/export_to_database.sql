WITH sent (table_name, texts, others, moment) AS (
    SELECT 'patient', [id, identifier, name, gender, address, telecom],
           [birth_date::VARCHAR, active::VARCHAR], created_at
    FROM patient
    UNION SELECT 'practitioner', [id, identifier, name, specialty, telecom], [active::VARCHAR], created_at
    FROM practitioner
    UNION SELECT 'encounter', [id, patient_id, practitioner_id, status, reason], [encounter_date::VARCHAR], created_at
    FROM encounter
    UNION SELECT 'observation', [id, patient_id, encounter_id, type, value, unit], [], recorded_at
    FROM observation
    UNION SELECT 'medication_request', [id, patient_id, practitioner_id, medication_name, dosage, status],
                 [], created_at
    FROM medication_request
), exported AS (
    SELECT unnest(['patient', 'practitioner', 'encounter', 'observation', 'medication_request']) AS table_name
)
SELECT table_name, count(texts) AS row_count,
       coalesce(sum(len(texts || others) - list_count(texts || others) + (moment IS NULL)::INT), 0)::BIGINT
           AS null_cells,
       coalesce(sum(list_sum([length(text) FOR text IN texts])), 0)::BIGINT AS text_length,
       max(moment) AS latest
FROM exported LEFT JOIN sent USING (table_name)
GROUP BY table_name
