SELECT medication_name, count(DISTINCT id) AS count,
       (row_number() OVER (ORDER BY count(DISTINCT id) DESC, medication_name))::INT AS position
FROM medication_request
WHERE medication_name IS NOT NULL
GROUP BY medication_name
QUALIFY position <= 3
