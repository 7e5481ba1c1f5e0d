SELECT m.id AS request_id, m.patient_id, m.created_at, e.id AS encounter_id, e.encounter_date,
       (m.created_at::DATE - e.encounter_date::DATE)::INT AS days_since
FROM medication_request m
LEFT JOIN encounter e ON e.patient_id = m.patient_id AND e.encounter_date <= m.created_at
QUALIFY row_number() OVER (PARTITION BY m.id, m.patient_id, m.created_at ORDER BY e.encounter_date DESC, e.id) = 1
