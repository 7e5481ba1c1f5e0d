SELECT id AS task_id,
       (start_date + CASE recurrence WHEN 'monthly' THEN to_months(k) WHEN 'weekly' THEN to_weeks(k)
                                     ELSE to_days(k) END)::DATE AS occurrence_date,
       k + 1 AS sequence_no
FROM (SELECT *, unnest(range(DATE '2027-12-31' - start_date + 1))::INT AS k FROM task)
WHERE CASE WHEN recurrence = 'none' THEN k = 0
           WHEN recurrence IN ('daily', 'weekly', 'monthly') THEN recurrence_count IS NULL OR k < recurrence_count END
  AND occurrence_date <= least(recurrence_end_date, DATE '2027-12-31')
