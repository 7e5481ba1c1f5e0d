WITH prescription AS (
    SELECT DISTINCT id, medication_name, dosage,
           regexp_extract(translate(trim(dosage, ' '), 'MGONCETWIDALY', 'mgoncetwidaly'),
                          '^([0-9]{1,9}(?:\.[0-9]+)?) ?mg (once|twice) daily$', ['mg', 'times']) AS part,
           try_cast(part['mg'] AS DOUBLE) * CASE part['times'] WHEN 'twice' THEN 2 ELSE 1 END AS daily_mg
    FROM medication_request
    WHERE medication_name IS NOT NULL
)
SELECT medication_name, count(*) AS prescriptions, count(daily_mg) AS readable,
       avg(daily_mg) AS mean_daily_mg, max(daily_mg) AS max_daily_mg
FROM prescription
GROUP BY medication_name
