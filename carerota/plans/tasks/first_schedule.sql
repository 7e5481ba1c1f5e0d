-- The result of build_task_schedule without its column person_id, which is drawn at random.
WITH slot AS (
    SELECT id AS task_id, recurrence,
           (start_date + if(recurrence = 'monthly', to_months(k), to_days(k)))::DATE AS occurrence_date
    FROM (SELECT *, unnest(range(if(recurrence = 'none', 1, recurrence_count)))::INT AS k FROM task)
    WHERE recurrence IN ('none', 'daily', 'monthly') AND start_date IS NOT NULL
)
SELECT task_id, occurrence_date, row_number() OVER in_order AS occurrence_id, 'Not Started' AS status,
       row_number() OVER in_order AS assignment_id, occurrence_date AS assigned_from,
       occurrence_date + CASE recurrence WHEN 'none' THEN 7 WHEN 'monthly' THEN 5 ELSE 0 END AS assigned_to
FROM slot
WINDOW in_order AS (ORDER BY task_id, occurrence_date)
