SELECT 'observation' AS table_name, id, count(*) AS row_count, count(DISTINCT o) AS versions
FROM observation o GROUP BY id HAVING row_count > 1
UNION ALL
SELECT 'medication_request', id, count(*) AS row_count, count(DISTINCT m)
FROM medication_request m GROUP BY id HAVING row_count > 1
