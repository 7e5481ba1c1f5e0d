SELECT patient_id FROM {{repeat_patient_counts}}
