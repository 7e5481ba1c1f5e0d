SELECT strftime(first_seen, '%Y-%m') AS yearmonth, count(DISTINCT patient_id) AS retained_patients
FROM {{dated_visits}}
WHERE encounter_date <> first_seen AND encounter_date <= first_seen + to_months(6)
GROUP BY yearmonth
