WITH quartiles AS (
    SELECT pulocationid, dolocationid,
           quantile_cont(seconds, 0.25) AS q1_seconds, quantile_cont(seconds, 0.75) AS q3_seconds
    FROM route_trips
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT pulocationid, dolocationid, tpep_pickup_datetime, seconds AS duration_seconds, q1_seconds, q3_seconds,
       CASE WHEN seconds > q3_seconds + 3 * (q3_seconds - q1_seconds) THEN 'slow'
            WHEN seconds < q1_seconds - 3 * (q3_seconds - q1_seconds) THEN 'fast' END AS side
FROM route_trips JOIN quartiles USING (pulocationid, dolocationid)
WHERE side IS NOT NULL
