WITH usual AS (
    SELECT seconds FROM valid_trips WHERE seconds BETWEEN 60 AND 3600
),
extremes AS (
    SELECT CASE WHEN min(seconds) = max(seconds) THEN 30 ELSE 0 END AS padding,
           min(seconds) - padding AS low, max(seconds) + padding AS high
    FROM usual
    HAVING count(*) > 0
)
SELECT bin::INT AS bin,
       (low + (high - low) * (bin - 1) / 60) / 60 AS bin_start,
       (low + (high - low) * bin / 60) / 60 AS bin_end,
       (SELECT count(*) FROM usual WHERE least(60, 60 * (seconds - low) // (high - low) + 1) = bins.bin) AS nb_trips
FROM (SELECT *, unnest(range(1, 61)) AS bin FROM extremes) AS bins
