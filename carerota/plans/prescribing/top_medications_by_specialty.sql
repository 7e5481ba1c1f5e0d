SELECT specialty,
       (row_number() OVER (PARTITION BY specialty ORDER BY count(DISTINCT m.id) DESC, medication_name))::INT
           AS position,
       medication_name, count(DISTINCT m.id) AS prescriptions
FROM medication_request m JOIN practitioner ON practitioner.id = m.practitioner_id
WHERE specialty IS NOT NULL AND medication_name IS NOT NULL
GROUP BY specialty, medication_name
QUALIFY position <= 3
