WITH readings AS (
    SELECT DISTINCT object_path, id AS city_id, date_trunc('hour', utc_time) AS hour, temperature
    FROM observations JOIN (SELECT DISTINCT object_path, id FROM weather_snapshots) USING (object_path)
    WHERE id IS NOT NULL AND utc_time IS NOT NULL AND temperature IS NOT NULL
),
means AS (
    SELECT city_id, hour, avg(temperature) AS mean FROM readings GROUP BY ALL
),
seasons AS (
    SELECT month(hour) AS month, hour(hour) AS hour_of_day, avg(temperature) AS typical FROM readings GROUP BY ALL
),
grid AS (
    SELECT city_id, unnest(range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-02-01', INTERVAL 1 HOUR)) AS hour
    FROM (SELECT DISTINCT city_id FROM readings)
),
estimates AS (
    SELECT grid.city_id, grid.hour, typical,
           CASE WHEN earlier.hour = grid.hour THEN earlier.mean END AS observed,
           CASE WHEN later.hour - earlier.hour <= INTERVAL 7 HOUR
                THEN earlier.mean
                     + (later.mean - earlier.mean) * epoch(grid.hour - earlier.hour) / epoch(later.hour - earlier.hour)
           END AS interpolated
    FROM grid
    ASOF LEFT JOIN means AS earlier ON earlier.city_id = grid.city_id AND earlier.hour <= grid.hour
    ASOF LEFT JOIN means AS later ON later.city_id = grid.city_id AND later.hour > grid.hour
    LEFT JOIN seasons ON month = month(grid.hour) AND hour_of_day = hour(grid.hour)
)
SELECT city_id, to_timestamp(epoch(hour)) AS hour_start, coalesce(observed, interpolated, typical) AS temperature,
       CASE WHEN observed IS NOT NULL THEN 'observed'
            WHEN interpolated IS NOT NULL THEN 'interpolated'
            WHEN typical IS NOT NULL THEN 'typical'
            ELSE 'missing' END AS origin
FROM estimates
