WITH files AS (
    SELECT DISTINCT object_path,
           strptime(parse_filename(object_path), 'weather_%Y%m%d_%H%M%S.json') AS polled,
           make_timestamp(epoch_us(arrived_at)) AS arrived
    FROM weather_snapshots
)
SELECT polled::DATE AS poll_date, count(*) AS nb_files,
       count(*) FILTER (arrived >= date_trunc('hour', polled) + INTERVAL 1 HOUR) AS after_their_hour,
       count(*) FILTER (arrived::DATE > polled::DATE) AS after_their_day,
       max(date_diff('second', polled, arrived)) AS max_delay_seconds
FROM files
GROUP BY ALL
