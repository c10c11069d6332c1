WITH RECURSIVE
flows AS (
    SELECT pu_location_id AS source, do_location_id AS target, count(*) AS trips FROM route_trips GROUP BY ALL
),
locations AS (
    SELECT location_id, sum(leaving)::BIGINT AS departures, sum(entering)::BIGINT AS arrivals, count(*) OVER () AS n
    FROM (
        SELECT source AS location_id, trips AS leaving, 0 AS entering FROM flows
        UNION ALL
        SELECT target, 0, trips FROM flows
    )
    GROUP BY location_id
),
scores(iteration, location_id, score) AS (
    SELECT 0, location_id, 1 / n FROM locations
    UNION ALL
    SELECT iteration + 1, location_id,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(departures = 0, score, 0)) OVER () / n)
    FROM scores
    JOIN locations USING (location_id)
    LEFT JOIN (
        SELECT target AS location_id, sum(score * trips / departures) AS received
        FROM scores JOIN locations USING (location_id) JOIN flows ON source = location_id
        GROUP BY target
    ) USING (location_id)
    WHERE iteration < 20
)
SELECT location_id, departures, arrivals, score
FROM scores JOIN locations USING (location_id)
WHERE iteration = 20
