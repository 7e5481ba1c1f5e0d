SELECT p.id AS patient_id,
       p.active,
       (SELECT count(*) FROM encounter e WHERE e.patient_id = p.id) AS encounters,
       (SELECT count(DISTINCT practitioner_id) FROM encounter e WHERE e.patient_id = p.id) AS practitioners,
       (SELECT min(encounter_date) FROM encounter e WHERE e.patient_id = p.id) AS first_encounter,
       (SELECT max(encounter_date) FROM encounter e WHERE e.patient_id = p.id) AS last_encounter,
       (SELECT count(DISTINCT o.id) FROM observation o WHERE o.patient_id = p.id) AS observations,
       (SELECT count(DISTINCT m.id) FROM medication_request m WHERE m.patient_id = p.id) AS prescriptions,
       (SELECT count(DISTINCT medication_name) FROM medication_request m WHERE m.patient_id = p.id) AS medications
FROM patient p
