-- Relations that the queries' SQL definitions share.
WITH
every_issue AS NOT MATERIALIZED (
    SELECT *,
           date_diff('second', date_trunc('second', tpep_pickup_datetime),
                               date_trunc('second', tpep_dropoff_datetime)) AS seconds
    FROM (
        SELECT 'first' AS issue, * FROM taxi_trips
        UNION ALL BY NAME
        SELECT 'second' AS issue, * FROM reissued_trips
    )
),
valid_in_every_issue AS NOT MATERIALIZED (
    SELECT *,
           pulocationid AS pu_location_id,
           dolocationid AS do_location_id,
           seconds / 60 AS trip_duration_minutes,
           CASE WHEN trip_distance <= 2 THEN '0-2km'
                WHEN trip_distance <= 5 THEN '2-5km'
                ELSE '>5km' END AS distance_bucket,
           CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
                             WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
           END AS payment_label,
           (tip_amount / fare_amount * 100)::FLOAT::DOUBLE AS tip_percentage,
           hour(tpep_pickup_datetime)::INT AS pickup_hour,
           dayofweek(tpep_pickup_datetime)::INT + 1 AS day_of_week
    FROM every_issue
    WHERE fare_amount > 0 AND trip_distance > 0 AND seconds > 0 AND seconds < 300 * 60
),
valid_trips AS NOT MATERIALIZED (
    SELECT * FROM valid_in_every_issue WHERE issue = 'first'
),
valid_trips_after_reissue AS NOT MATERIALIZED (
    SELECT * FROM valid_in_every_issue
    WHERE issue = 'second' OR source_month NOT IN (SELECT source_month FROM reissued_trips)
),
route_trips AS NOT MATERIALIZED (
    SELECT * FROM valid_trips WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
),
distance_tip_points AS NOT MATERIALIZED (
    SELECT * FROM valid_trips WHERE trip_distance BETWEEN 0.5 AND 25 AND tip_percentage BETWEEN 0 AND 100
),
valuable_zones AS NOT MATERIALIZED (
    SELECT pu_location_id, count(*) AS total_trips, fsum(total_amount) AS total_spent,
           avg(tip_percentage) AS avg_tip_percentage, avg(trip_distance) AS avg_trip_distance,
           avg(total_amount) AS avg_ticket
    FROM valid_trips
    GROUP BY ALL
    HAVING total_trips > 10 AND total_spent > 300 AND avg_tip_percentage > 15
),
stamped_snapshots AS NOT MATERIALIZED (
    SELECT *,
           [
               CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
                    THEN TRY_CAST(stamp AS TIMESTAMPTZ) END
               FOR stamp IN [_ingested_at, _ingested_at || 'Z', ingested_at, ingested_at || 'Z']
           ] AS stamps
    FROM weather_snapshots
),
observations AS NOT MATERIALIZED (
    SELECT object_path,
           arrived_at,
           _city AS city,
           coalesce(stamps[1], stamps[2]) AS collector_time,
           coalesce(collector_time, stamps[3], stamps[4],
                    to_timestamp(CASE WHEN dt BETWEEN 0 AND 253402300799 THEN dt END)) AS recorded_at,
           make_timestamp(epoch_us(recorded_at)) AS utc_time,
           utc_time + to_seconds(s.timezone) AS local_time,
           s.main['temp'] AS temperature,
           s.main['feels_like'] AS feels_like,
           TRY_CAST(s.main['humidity'] AS INT) AS humidity,
           wind['speed'] AS wind_speed,
           TRY_CAST(wind['deg'] AS INT) AS wind_deg,
           weather[1]['main'] AS weather_main,
           weather[1]['description'] AS weather_description,
           CASE WHEN lower(weather_main) = 'clear' THEN 'Clear'
                WHEN lower(weather_main) IN ('rain', 'drizzle') THEN 'Rainy'
                WHEN lower(weather_main) IN ('thunderstorm', 'snow') THEN 'Stormy'
                ELSE 'Other' END AS weather_category,
           CASE WHEN weather_main IN ('Rain', 'Drizzle') THEN 'Rainy'
                WHEN weather_main IN ('Thunderstorm', 'Snow') THEN 'Stormy'
                ELSE 'Clear' END AS exact_case_category,
           hour(utc_time)::INT AS pickup_hour,
           dayofweek(utc_time)::INT + 1 AS day_of_week
    FROM stamped_snapshots AS s
),
slots AS NOT MATERIALIZED (
    SELECT pickup_hour, day_of_week,
           avg(COLUMNS(['temperature', 'feels_like', 'humidity', 'wind_speed'])),
           max(COLUMNS(['weather_main', 'weather_description', 'weather_category']))
    FROM observations
    GROUP BY pickup_hour, day_of_week
),
enriched_trips AS NOT MATERIALIZED (
    SELECT * FROM valid_trips LEFT JOIN slots USING (pickup_hour, day_of_week)
),
observed_hours AS NOT MATERIALIZED (
    SELECT local_hour, weather_category, coalesce(demand, 0) AS demand
    FROM (
        SELECT date_trunc('hour', local_time) AS local_hour, weather_category
        FROM observations
        WHERE local_time IS NOT NULL
        GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY local_hour ORDER BY count(*) DESC, weather_category DESC) = 1
    )
    LEFT JOIN (
        SELECT date_trunc('hour', tpep_pickup_datetime) AS local_hour, count(*) AS demand
        FROM valid_trips
        GROUP BY 1
    ) USING (local_hour)
),
attempts AS NOT MATERIALIZED (
    SELECT DISTINCT *,
           make_timestamp(epoch_us(collected_at)) AS utc_time,
           coalesce(http_status < 400 AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS good
    FROM weather_responses
),
good_answers AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN good THEN body END::JSON AS payload,
           TRY_CAST(payload ->> '$.main.temp' AS DOUBLE) AS temperature,
           TRY_CAST(trunc(TRY_CAST(payload ->> '$.main.humidity' AS DOUBLE)) AS INT) AS humidity,
           TRY_CAST(payload ->> '$.wind.speed' AS DOUBLE) AS wind_speed,
           payload ->> '$.weather[0].main' AS weather_main,
           CASE WHEN lower(weather_main) = 'clear' THEN 'Clear'
                WHEN lower(weather_main) IN ('rain', 'drizzle') THEN 'Rainy'
                WHEN lower(weather_main) IN ('thunderstorm', 'snow') THEN 'Stormy'
                ELSE 'Other' END AS weather_category,
           CASE units WHEN 'metric' THEN temperature WHEN 'imperial' THEN (temperature - 32) / 1.8
                      WHEN 'standard' THEN temperature - 273.15 END AS temp_c,
           CASE units WHEN 'metric' THEN wind_speed WHEN 'imperial' THEN wind_speed * 0.44704
                      WHEN 'standard' THEN wind_speed END AS wind_ms,
           hour(utc_time)::INT AS pickup_hour,
           dayofweek(utc_time)::INT + 1 AS day_of_week
    FROM attempts
    WHERE good
)
