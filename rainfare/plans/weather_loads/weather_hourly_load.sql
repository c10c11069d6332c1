SELECT collector_time AS recorded_at,
       temperature::FLOAT::DOUBLE AS temperature,
       feels_like::FLOAT::DOUBLE AS feels_like,
       humidity,
       wind_speed::FLOAT::DOUBLE AS wind_speed,
       wind_deg, weather_main, weather_description,
       exact_case_category AS weather_category,
       CASE WHEN collector_time IS NOT NULL THEN pickup_hour END AS pickup_hour,
       CASE WHEN collector_time IS NOT NULL THEN day_of_week END AS day_of_week,
       TIMESTAMPTZ '2026-03-01 00:00:00+00' AS ingested_at
FROM observations
WHERE temperature IS NOT NULL
