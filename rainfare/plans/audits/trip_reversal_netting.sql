WITH numbered AS (
    SELECT source_month, round(fare_amount * 100)::BIGINT AS cents,
           (source_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid) AS ride,
           row_number() OVER (PARTITION BY ride, cents) AS nth,
           count(*) FILTER (cents < 0) OVER (PARTITION BY ride, abs(cents)) AS its_reversals
    FROM taxi_trips
    WHERE cents <> 0
)
SELECT source_month, count(*) FILTER (cents > 0) AS charges, count(*) FILTER (cents < 0) AS reversals,
       count(*) FILTER (cents > 0 AND nth <= its_reversals) AS "matched",
       reversals - "matched" AS unmatched_reversals,
       coalesce(sum(cents) FILTER (cents > 0), 0)::BIGINT AS gross_fare_cents,
       coalesce(sum(cents) FILTER (cents > 0 AND nth > its_reversals), 0)::BIGINT AS net_fare_cents
FROM numbered
GROUP BY source_month
