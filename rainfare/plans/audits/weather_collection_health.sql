SELECT city, utc_time::DATE AS collection_date,
       count(DISTINCT collected_at) AS cycles,
       count(*) FILTER (good AND attempt = 1) AS first_try,
       count(DISTINCT collected_at) FILTER (good) - first_try AS recovered,
       cycles - first_try - recovered AS failed,
       count(*) AS attempts,
       count(*) FILTER (http_status IS NULL) AS no_answer,
       count(*) FILTER (http_status >= 400) AS http_errors,
       count(*) FILTER (http_status < 400 AND NOT good) AS bad_payloads
FROM attempts
GROUP BY 1, 2
