WITH weather_lengths AS (
    SELECT length(rtrim(weather_main, ' ')) AS main_length,
           length(rtrim(weather_description, ' ')) AS description_length,
           coalesce(main_length, 0) <= 50 AND coalesce(description_length, 0) <= 100 AS fits
    FROM observations
),
offered AS (
    SELECT 'fact_taxi_trips' AS table_name, 'store_and_fwd_flag' AS column_name, 1 AS max_length,
           length(rtrim(store_and_fwd_flag, ' ')) AS characters, coalesce(characters, 0) <= 1 AS fits
    FROM valid_trips
    UNION ALL
    SELECT 'dim_weather', 'weather_main', 50, main_length, fits FROM weather_lengths
    UNION ALL
    SELECT 'dim_weather', 'weather_description', 100, description_length, fits FROM weather_lengths
),
limits(table_name, column_name, max_length) AS (
    VALUES ('fact_taxi_trips', 'store_and_fwd_flag', 1),
           ('dim_weather', 'weather_main', 50),
           ('dim_weather', 'weather_description', 100)
)
SELECT table_name, column_name, max_length, max(characters)::INT AS longest,
       count(*) FILTER (characters > max_length) AS rows_too_long,
       count(fits) AS rows_offered, count(*) FILTER (fits) AS rows_loaded
FROM limits LEFT JOIN offered USING (table_name, column_name, max_length)
GROUP BY ALL
