WITH usable AS (
    SELECT *
    FROM task_assignment
    WHERE task_id IS NOT NULL AND person_id IS NOT NULL AND assigned_from <= coalesce(assigned_to, assigned_from)
), opening AS (
    SELECT DISTINCT task_id, person_id, assigned_from AS period_from
    FROM usable w
    WHERE NOT EXISTS (
        FROM usable v
        WHERE v.task_id = w.task_id AND v.person_id = w.person_id AND v.assigned_from < w.assigned_from
          AND (v.assigned_to IS NULL OR v.assigned_to + 1 >= w.assigned_from)
    )
)
SELECT w.task_id, w.person_id, period_from,
       CASE WHEN count(assigned_to) = count(*) THEN max(assigned_to) END AS period_to, count(*) AS windows
FROM usable w
ASOF JOIN opening o ON w.task_id = o.task_id AND w.person_id = o.person_id AND w.assigned_from >= o.period_from
GROUP BY ALL
