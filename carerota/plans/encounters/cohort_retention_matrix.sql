WITH visit AS (
    SELECT patient_id, strftime(first_seen, '%Y-%m') AS yearmonth,
           date_diff('month', date_trunc('month', first_seen), date_trunc('month', encounter_date))::INT AS months_since
    FROM {{dated_visits}}
), cohort AS (
    SELECT yearmonth, count(DISTINCT patient_id) AS cohort_size FROM visit GROUP BY yearmonth
)
SELECT yearmonth, months_since, count(DISTINCT patient_id) AS patients, cohort_size, patients / cohort_size AS share
FROM visit JOIN cohort USING (yearmonth)
GROUP BY yearmonth, months_since, cohort_size
