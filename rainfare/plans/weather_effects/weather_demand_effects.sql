-- Each step updates one factor, so 30 iterations over the three factors take 90 steps.
WITH RECURSIVE
fit(step, h, d, w, hours, trips, of_hour, of_weekday, of_weather) AS (
    SELECT 0, hour(local_hour), dayofweek(local_hour) + 1, weather_category, count(*), sum(demand),
           1::DOUBLE, 1::DOUBLE, 1::DOUBLE
    FROM observed_hours
    GROUP BY 2, 3, 4
    UNION ALL
    SELECT step + 1, h, d, w, hours, trips,
           if(step % 3 <> 0, of_hour, coalesce(
               sum(trips) OVER by_hour / nullif(sum(hours * of_weekday * of_weather) OVER by_hour, 0), 0)),
           if(step % 3 <> 1, of_weekday, coalesce(
               sum(trips) OVER by_weekday / nullif(sum(hours * of_hour * of_weather) OVER by_weekday, 0), 0)),
           if(step % 3 <> 2, of_weather, coalesce(
               sum(trips) OVER by_weather / nullif(sum(hours * of_hour * of_weekday) OVER by_weather, 0), 0))
    FROM fit
    WHERE step < 90
    WINDOW by_hour AS (PARTITION BY h), by_weekday AS (PARTITION BY d), by_weather AS (PARTITION BY w)
)
SELECT factor, factor_level, sum(hours)::BIGINT AS nb_hours, sum(trips)::BIGINT AS nb_trips,
       max(multiplier) AS multiplier
FROM (
    SELECT hours, trips, unnest(['hour', 'weekday', 'weather']) AS factor,
           unnest([h::TEXT, d::TEXT, w]) AS factor_level, unnest([of_hour, of_weekday, of_weather]) AS multiplier
    FROM fit
    WHERE step = 90
)
GROUP BY ALL
