WITH factors(position, factor) AS (
    VALUES (1, 'weather_category'), (2, 'distance_bucket'), (3, 'pickup_hour'), (4, 'payment_label'),
           (5, 'pu_location_id')
),
levelled AS (
    SELECT tip_percentage AS tip, unnest(range(1, 6)) AS position,
           unnest([weather_category, distance_bucket, pickup_hour::TEXT, payment_label, pu_location_id::TEXT]) AS level
    FROM enriched_trips
    WHERE tip_percentage BETWEEN 0 AND 100
),
centred AS (
    SELECT *, avg(tip) OVER (PARTITION BY position) AS overall, avg(tip) OVER (PARTITION BY position, level) AS of_level
    FROM levelled
)
SELECT factor, count(DISTINCT coalesce(level, '')) FILTER (tip IS NOT NULL) AS nb_levels, count(tip) AS nb_trips,
       CASE WHEN min(tip) < max(tip) THEN sum((of_level - overall) ^ 2) / sum((tip - overall) ^ 2) END AS explained_share
FROM factors LEFT JOIN centred USING (position)
GROUP BY factor
