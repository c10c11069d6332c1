SELECT source_month, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance,
       fare_amount, tip_amount,
       CASE WHEN copies_before = 0 THEN 'added' WHEN copies_after = 0 THEN 'removed' ELSE 'recounted' END AS change_kind,
       copies_before, copies_after
FROM (
    SELECT * EXCLUDE (issue), count(*) FILTER (issue = 'first') AS copies_before,
           count(*) FILTER (issue = 'second') AS copies_after
    FROM every_issue
    WHERE source_month IN (SELECT source_month FROM reissued_trips)
    GROUP BY ALL
)
WHERE copies_before <> copies_after
