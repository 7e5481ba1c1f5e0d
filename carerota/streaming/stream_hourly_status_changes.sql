SELECT timezone('UTC', date_trunc('hour', timezone('UTC', changed_at))) AS hour_start, status,
       count(*) AS updates, count(*) FILTER (received_at > changed_at + to_hours(1)) AS late_updates
FROM (SELECT DISTINCT * FROM occurrence_update)
WHERE status IN ('Not Started', 'In Progress', 'Completed')
GROUP BY ALL
