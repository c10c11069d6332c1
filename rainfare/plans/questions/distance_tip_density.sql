WITH scaled AS (
    SELECT min(trip_distance) OVER () AS min_x, max(trip_distance) OVER () - min_x AS width,
           min(tip_percentage) OVER () AS min_y, max(tip_percentage) OVER () - min_y AS height,
           CASE WHEN width = 0 THEN 0 ELSE (trip_distance - min_x) / width * 40 END AS u,
           CASE WHEN height = 0 THEN 0 ELSE (tip_percentage - min_y) / height * 23 END AS v
    FROM distance_tip_points
),
placed AS (
    SELECT *, round_even(u, 0) AS u1, round_even(v, 0) AS v1,
           least(floor(u), 39) + 0.5 AS u2, least(floor(v), 22) + 0.5 AS v2,
           ((u - u2) ^ 2 + 3 * (v - v2) ^ 2) - ((u - u1) ^ 2 + 3 * (v - v1) ^ 2) > 1e-11 AS first_wins,
           CASE WHEN first_wins THEN u1 ELSE u2 END AS centre_u,
           CASE WHEN first_wins THEN v1 ELSE v2 END AS centre_v
    FROM scaled
)
SELECT (2 * centre_u)::INT AS cell_x, (2 * centre_v)::INT AS cell_y,
       min_x + centre_u / 40 * width AS centre_distance, min_y + centre_v / 23 * height AS centre_tip_pct,
       count(*) AS nb_trips
FROM placed
GROUP BY ALL
