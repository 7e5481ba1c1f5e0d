SELECT * EXCLUDE (span),
       year(span)::INT AS span_years, month(span)::INT AS span_months, day(span)::INT AS span_days
FROM (
    SELECT patient_id, min(encounter_date) AS first_date, max(encounter_date) AS max_encounter_date,
           age(max_encounter_date::DATE, first_date::DATE) AS span
    FROM encounter
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id
)
