SELECT t.id, t.start_date, t.recurrence_count
FROM task t
WHERE t.recurrence_count NOTNULL AND t.title = 'Count shelf stock'
