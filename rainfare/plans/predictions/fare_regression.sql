-- Regressing on the part of the duration that the distance doesn't explain gives the price per minute.
WITH metered AS (
    SELECT source_month, fare_amount AS fare, trip_distance AS distance, trip_duration_minutes AS duration,
           duration - distance * regr_slope(duration, distance) OVER (PARTITION BY source_month) AS delay
    FROM valid_trips
    WHERE ratecodeid = 1 AND trip_distance BETWEEN 0.5 AND 25 AND trip_duration_minutes BETWEEN 1 AND 60
),
timed AS (
    SELECT *,
           CASE WHEN isfinite(delay) AND max(delay) OVER month - min(delay) OVER month > 1e-6
                THEN regr_slope(fare, CASE WHEN isfinite(delay) THEN delay END) OVER month END AS per_minute,
           fare - per_minute * duration AS rest
    FROM metered
    WINDOW month AS (PARTITION BY source_month)
),
fitted AS (
    SELECT *, regr_intercept(rest, distance) OVER month AS base_fare,
           regr_slope(rest, distance) OVER month AS per_distance
    FROM timed
    WINDOW month AS (PARTITION BY source_month)
)
SELECT source_month, count(*) AS nb_trips, base_fare, per_distance, per_minute,
       sqrt(avg((rest - base_fare - per_distance * distance) ^ 2)) AS rmse
FROM fitted
GROUP BY ALL
