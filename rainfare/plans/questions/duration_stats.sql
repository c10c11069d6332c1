SELECT nb_trips, round_even(round(COLUMNS('_minutes') * 100, 7), 0) / 100
FROM (
    SELECT count(*) AS nb_trips, avg(m) AS mean_minutes, stddev_samp(m) AS std_minutes, min(m) AS min_minutes,
           quantile_cont(m, 0.25) AS p25_minutes, quantile_cont(m, 0.5) AS p50_minutes,
           quantile_cont(m, 0.75) AS p75_minutes, max(m) AS max_minutes
    FROM (SELECT trip_duration_minutes AS m FROM valid_trips)
    WHERE m BETWEEN 1 AND 60
)
