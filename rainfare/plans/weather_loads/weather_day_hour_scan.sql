SELECT DISTINCT object_path, contains(object_path, '/weather_20250506_10') AS in_hour, _city AS city,
       _ingested_at AS stamp, dt, s.main['temp'] AS temperature, weather[1]['description'] AS weather_description
FROM weather_snapshots AS s
WHERE object_path GLOB '*/2025/05/06/weather_*.json'
