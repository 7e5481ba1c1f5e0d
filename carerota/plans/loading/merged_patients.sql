-- The result of upsert_patients without its column id, whose new values are not fixed.
WITH request AS (
    SELECT request_id, fields ->> 'identifier' AS identifier, fields
    FROM {{parsed_requests}}
    WHERE table_name = 'patient' AND identifier IS NOT NULL
), setting AS (
    SELECT identifier, field, fields ->> field AS value
    FROM (SELECT *, unnest(json_keys(fields)) AS field FROM request)
    QUALIFY request_id = max(request_id) OVER (PARTITION BY identifier, field)
), change AS (
    SELECT identifier, map(list(field), list(value)) AS given FROM setting GROUP BY identifier
)
SELECT identifier,
       if(map_contains(given, 'name'), given['name'], name) AS name,
       if(map_contains(given, 'gender'), given['gender'], gender) AS gender,
       if(map_contains(given, 'birth_date'), given['birth_date']::DATE, birth_date) AS birth_date,
       if(map_contains(given, 'address'), given['address'], address) AS address,
       if(map_contains(given, 'telecom'), given['telecom'], telecom) AS telecom,
       if(map_contains(given, 'active'), given['active']::BOOLEAN, if(id IS NULL, true, active)) AS active,
       if(id IS NULL, TIMESTAMP '2026-01-01', created_at) AS created_at,
       id AS stored_id,
       CASE WHEN id IS NULL THEN 'inserted' WHEN given IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM patient FULL JOIN change USING (identifier)
