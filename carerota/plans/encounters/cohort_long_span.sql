SELECT strftime(first_seen, '%Y-%m') AS yearmonth, count(DISTINCT patient_id) AS count
FROM {{dated_visits}}
WHERE encounter_date::DATE > first_seen::DATE + to_months(6)
GROUP BY yearmonth
