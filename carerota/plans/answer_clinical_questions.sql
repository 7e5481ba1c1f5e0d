SELECT 'active_patients' AS answer, count(*) AS row_count FROM {{active_patients}}
UNION ALL SELECT 'patient_encounters', count(*) FROM {{patient_encounters}}
UNION ALL SELECT 'patient_observations', count(*) FROM {{patient_observations}}
UNION ALL SELECT 'latest_encounter_ties', count(*) FROM {{latest_encounter_ties}}
UNION ALL SELECT 'latest_encounter', count(*) FROM {{latest_encounter}}
UNION ALL SELECT 'repeat_patient_counts', count(*) FROM {{repeat_patient_counts}}
UNION ALL SELECT 'repeat_patients', count(*) FROM {{repeat_patients}}
UNION ALL SELECT 'top_medications', count(*) FROM {{top_medications}}
UNION ALL SELECT 'non_prescribers', count(*) FROM {{non_prescribers}}
UNION ALL SELECT 'avg_encounters_seen_patients', count(*) FROM {{avg_encounters_seen_patients}}
UNION ALL SELECT 'avg_encounters_all_patients', count(*) FROM {{avg_encounters_all_patients}}
UNION ALL SELECT 'rx_without_encounter', count(*) FROM {{rx_without_encounter}}
UNION ALL SELECT 'cohort_long_span', count(*) FROM {{cohort_long_span}}
UNION ALL SELECT 'cohort_retention', count(*) FROM {{cohort_retention}}
