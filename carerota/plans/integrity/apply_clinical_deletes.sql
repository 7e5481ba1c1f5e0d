WITH gone AS (
    SELECT encounter_id AS id FROM delete_request EXCEPT SELECT encounter_id FROM observation
), blocker AS (
    SELECT parent_table, parent_id, count(*) AS blocking_rows
    FROM {{delete_restrict}} ANTI JOIN gone ON child_table = 'encounter' AND child_id = gone.id
    GROUP BY ALL
), stored (parent_table, parent_id, found) AS (
    SELECT 'encounter', id, true FROM encounter
    UNION ALL SELECT 'patient', id, true FROM patient
    UNION ALL SELECT 'practitioner', id, true FROM practitioner
)
SELECT parent_table AS table_name, parent_id AS id,
       CASE WHEN found IS NULL THEN 'not_found' WHEN blocker.blocking_rows > 0 THEN 'refused'
            ELSE 'deleted' END AS outcome,
       coalesce(blocker.blocking_rows, 0) AS blocking_rows
FROM {{delete_targets}}
LEFT JOIN stored USING (parent_table, parent_id)
LEFT JOIN blocker USING (parent_table, parent_id)
WHERE parent_table IN ('encounter', 'patient', 'practitioner')
