WITH RECURSIVE
direct AS (
    SELECT pu_location_id AS from_zone, do_location_id AS to_zone,
           list_sort(list(seconds))[(count(*) + 1) // 2] AS direct_seconds
    FROM route_trips
    WHERE pu_location_id <> do_location_id
    GROUP BY ALL
    HAVING count(*) >= 3
),
chains(from_zone, to_zone, best_seconds, legs) USING KEY (from_zone, to_zone) AS (
    SELECT *, 1 FROM direct
    UNION ALL
    SELECT chains.from_zone, onward.to_zone, min(chains.best_seconds + direct_seconds), min(chains.legs) + 1
    FROM chains
    JOIN direct AS onward ON onward.from_zone = chains.to_zone AND onward.to_zone <> chains.from_zone
    LEFT JOIN recurring.chains AS known ON known.from_zone = chains.from_zone AND known.to_zone = onward.to_zone
    WHERE known.best_seconds IS NULL OR chains.best_seconds + direct_seconds < known.best_seconds
    GROUP BY 1, 2
)
SELECT * FROM chains LEFT JOIN direct USING (from_zone, to_zone)
