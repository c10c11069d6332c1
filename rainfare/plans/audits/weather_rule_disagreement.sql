SELECT weather_category AS daily_category,
       CASE WHEN temperature IS NULL THEN 'Dropped' ELSE exact_case_category END AS hourly_category,
       count(*) AS nb_snapshots,
       count(*) FILTER (collector_time IS NULL AND recorded_at IS NOT NULL) AS nb_time_fallback,
       count(*) FILTER (recorded_at IS NULL) AS nb_untimed
FROM observations
GROUP BY ALL
