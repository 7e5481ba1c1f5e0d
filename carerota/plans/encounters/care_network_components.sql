WITH RECURSIVE seen AS (
    SELECT DISTINCT patient_id, practitioner_id
    FROM encounter
    WHERE patient_id IS NOT NULL AND practitioner_id IS NOT NULL
), link AS (
    SELECT DISTINCT a.practitioner_id AS one, b.practitioner_id AS other FROM seen a JOIN seen b USING (patient_id)
), reach (practitioner_id, colleague) AS (
    SELECT one, other FROM link
    UNION SELECT practitioner_id, other FROM reach JOIN link ON one = colleague
), member AS (
    SELECT practitioner_id, min(colleague) AS network_id, count(*) AS practitioners FROM reach GROUP BY ALL
), network AS (
    SELECT network_id, count(DISTINCT patient_id) AS patients FROM member JOIN seen USING (practitioner_id) GROUP BY ALL
)
SELECT * FROM member JOIN network USING (network_id)
