-- The windows that hand_over_assignments returns, without their person.
WITH staff AS (
    SELECT id, EXISTS (FROM delete_request r WHERE r.person_id = p.id) AS leaves FROM person p
), reviewed AS (
    SELECT a.*,
           CASE WHEN (leaves AND assigned_from IS NOT NULL
                      AND coalesce(assigned_to, 'infinity') >= greatest(assigned_from, DATE '2026-01-01')) IS NOT TRUE
                    THEN 'kept'
                WHEN assigned_from < DATE '2026-01-01' THEN 'closed' ELSE 'deleted' END AS action
    FROM task_assignment a LEFT JOIN staff ON staff.id = a.person_id
), lost AS (
    SELECT task_id, greatest(assigned_from, DATE '2026-01-01') AS first_day,
           nullif(max(coalesce(assigned_to, 'infinity')), 'infinity') AS last_day
    FROM reviewed
    WHERE action <> 'kept' AND task_id IN (SELECT id FROM task)
    GROUP BY ALL
)
SELECT id AS stored_id, task_id, assigned_from,
       CASE WHEN action = 'closed' THEN DATE '2025-12-31' ELSE assigned_to END AS assigned_to, action
FROM reviewed
UNION ALL
SELECT NULL, task_id, first_day, last_day, 'inserted'
FROM lost
WHERE (SELECT count(*) FROM staff WHERE NOT leaves)
    > (SELECT count(DISTINCT staff.id) FROM task_assignment a JOIN staff ON staff.id = a.person_id
       WHERE NOT leaves AND a.task_id = lost.task_id AND a.assigned_from = first_day)
