WITH calendar AS (
    SELECT unnest(generate_series(min(encounter_date)::DATE, max(encounter_date)::DATE, to_days(1)))::DATE AS day
    FROM encounter
)
SELECT day,
       count(id) AS encounters,
       count(id) FILTER (status = 'planned') AS planned,
       count(id) FILTER (status = 'in-progress') AS in_progress,
       count(id) FILTER (status = 'finished') AS finished,
       count(id) FILTER (status = 'cancelled') AS cancelled,
       encounters - planned - in_progress - finished - cancelled AS other,
       (sum(count(id)) OVER (ORDER BY day ROWS 6 PRECEDING))::BIGINT AS last_7_days
FROM calendar LEFT JOIN encounter ON encounter_date::DATE = day
GROUP BY day
