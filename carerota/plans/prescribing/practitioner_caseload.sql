SELECT p.id AS practitioner_id,
       p.specialty,
       (SELECT count(*) FROM encounter e WHERE e.practitioner_id = p.id) AS encounters,
       (SELECT count(DISTINCT patient_id) FROM encounter e WHERE e.practitioner_id = p.id) AS patients_seen,
       (SELECT count(DISTINCT m.id) FROM medication_request m WHERE m.practitioner_id = p.id) AS prescriptions,
       (SELECT count(DISTINCT patient_id) FROM medication_request m WHERE m.practitioner_id = p.id)
           AS patients_prescribed,
       (SELECT count(patient_id)
        FROM (SELECT practitioner_id, patient_id FROM medication_request
              EXCEPT SELECT practitioner_id, patient_id FROM encounter) unseen
        WHERE unseen.practitioner_id = p.id) AS prescribed_unseen
FROM practitioner p
