WITH each_second AS (
    SELECT unnest(range(date_trunc('second', tpep_pickup_datetime), date_trunc('second', tpep_dropoff_datetime),
                        INTERVAL 1 SECOND)) AS moment
    FROM valid_trips
)
SELECT moment::DATE AS service_date, max(under_way) AS peak_trips,
       arg_min(moment, (-under_way, moment)) AS peak_at, sum(under_way)::BIGINT AS busy_seconds
FROM (SELECT moment, count(*) AS under_way FROM each_second GROUP BY ALL)
GROUP BY ALL
