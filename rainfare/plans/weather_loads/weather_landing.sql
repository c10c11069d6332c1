SELECT city, collected_at, strftime(utc_time, '%Y/%m/%d') AS day_folder,
       CASE WHEN json_type(payload, '$.dt') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(payload ->> '$.dt' AS BIGINT) END AS dt,
       temperature, weather_main
FROM good_answers
QUALIFY attempt = min(attempt) OVER (PARTITION BY city, collected_at)
