WITH readings AS (
    SELECT local_time, {'observed_local': local_time, 'object_path': object_path, 'temperature': temperature,
                        'weather_category': weather_category} AS reading
    FROM observations
    WHERE local_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY local_time ORDER BY object_path DESC) = 1
)
SELECT tpep_pickup_datetime, pulocationid, total_amount,
       unnest(CASE WHEN tpep_pickup_datetime <= local_time + INTERVAL 3 HOUR THEN reading END)
FROM valid_trips ASOF LEFT JOIN readings ON tpep_pickup_datetime >= local_time
