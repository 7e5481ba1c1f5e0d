SELECT id FROM patient
INTERSECT SELECT patient_id FROM medication_request
EXCEPT SELECT patient_id FROM encounter
