WITH every_slot AS (
    SELECT (range % 24)::INT AS pickup_hour, (range // 24 + 1)::INT AS day_of_week FROM range(168)
),
pairs AS (
    SELECT pickup_hour, day_of_week, count(*) AS nb_pairs,
           count(*) FILTER (tpep_pickup_datetime::DATE = utc_time::DATE) AS nb_same_date_pairs
    FROM valid_trips JOIN observations USING (pickup_hour, day_of_week)
    GROUP BY ALL
)
SELECT pickup_hour, day_of_week, coalesce(COLUMNS('^nb_'), 0)
FROM every_slot
NATURAL LEFT JOIN (SELECT pickup_hour, day_of_week, count(*) AS nb_trips FROM valid_trips GROUP BY ALL)
NATURAL LEFT JOIN (SELECT pickup_hour, day_of_week, count(*) AS nb_observations FROM observations GROUP BY ALL)
NATURAL LEFT JOIN pairs
