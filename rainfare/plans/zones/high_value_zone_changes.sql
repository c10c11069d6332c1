WITH figures AS (
    SELECT pu_location_id, (source_month || '-01')::DATE AS month, count(*) AS trips,
           trips > 10 AND round(sum(total_amount), 6) > 300 AND round(avg(tip_percentage), 6) > 15 AS qualifies
    FROM valid_trips
    WHERE pu_location_id IS NOT NULL
    GROUP BY 1, 2
),
listed AS (
    SELECT *, row_number() OVER (PARTITION BY pu_location_id, run ORDER BY month)::INT AS streak
    FROM (
        SELECT *, month - to_months(row_number() OVER (PARTITION BY pu_location_id ORDER BY month)::INT) AS run
        FROM figures
        WHERE qualifies
    )
),
listed_before AS (
    SELECT pu_location_id, (month + INTERVAL 1 MONTH)::DATE AS month, true AS was_listed FROM listed
)
SELECT strftime(month, '%Y-%m') AS source_month, pu_location_id,
       CASE WHEN streak IS NULL THEN 'left' WHEN was_listed THEN 'stayed' ELSE 'entered' END AS status,
       coalesce(streak, 0) AS streak_months, coalesce(figures.trips, 0) AS nb_trips
FROM listed
FULL JOIN listed_before USING (pu_location_id, month)
LEFT JOIN figures USING (pu_location_id, month)
WHERE strftime(month, '%Y-%m') IN (SELECT source_month FROM taxi_trips)
