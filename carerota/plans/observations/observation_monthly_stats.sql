WITH reading AS (
    SELECT DISTINCT *, regexp_split_to_array(ltrim(value, ' '), '[ /]')[1] AS word,
           CASE WHEN regexp_full_match(word, '-?[0-9]{1,15}(\.[0-9]+)?') THEN word::DOUBLE END AS number
    FROM observation
    WHERE type IS NOT NULL AND recorded_at IS NOT NULL
)
SELECT type, coalesce(unit, '') AS unit, strftime(recorded_at, '%Y-%m') AS yearmonth,
       count(*) AS readings, count(number) AS numeric_readings,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM reading
GROUP BY ALL
