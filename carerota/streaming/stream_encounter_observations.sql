SELECT DISTINCT o.id AS observation_id, o.patient_id, o.type, o.value, o.recorded_at,
       o.encounter_id, e.practitioner_id, e.encounter_date
FROM observation o JOIN encounter e ON e.id = o.encounter_id
WHERE o.recorded_at BETWEEN e.encounter_date AND e.encounter_date + to_hours(24)
