SELECT DISTINCT o.id AS observation_id, o.encounter_id,
       o.patient_id AS observation_patient_id, e.patient_id AS encounter_patient_id
FROM observation o JOIN encounter e ON e.id = o.encounter_id
WHERE o.patient_id <> e.patient_id
