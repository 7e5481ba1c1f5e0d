SELECT strftime(first_seen, '%Y-%m') AS yearmonth,
       count(DISTINCT patient_id) AS cohort_size,
       count(DISTINCT patient_id)
           FILTER (encounter_date <> first_seen AND encounter_date <= first_seen + to_months(6)) AS retained_patients
FROM {{dated_visits}}
GROUP BY yearmonth
