SELECT * EXCLUDE (encounter_id), rank() OVER (ORDER BY value DESC NULLS FIRST) AS position
FROM (SELECT DISTINCT * FROM observation)
WHERE patient_id = '00000000-0000-4000-8000-000000000001'
