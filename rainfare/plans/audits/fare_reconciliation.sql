WITH gaps AS (
    SELECT source_month, vendorid,
           round(total_amount * 100)::BIGINT - list_sum([
               round(coalesce(charge, 0) * 100)::BIGINT
               FOR charge IN [fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                              congestion_surcharge, airport_fee, cbd_congestion_fee]
           ]) AS gap
    FROM taxi_trips
)
SELECT source_month, vendorid, count(*) AS nb_rows, count(*) - count(gap) AS no_total,
       count(*) FILTER (gap = 0) AS balanced, count(*) FILTER (gap > 0) AS overcharged,
       count(*) FILTER (gap < 0) AS undercharged,
       coalesce(sum(gap), 0)::BIGINT AS net_gap_cents, coalesce(max(abs(gap)), 0)::BIGINT AS max_gap_cents
FROM gaps
GROUP BY ALL
