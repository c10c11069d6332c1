WITH RECURSIVE
routes AS (
    SELECT pu_location_id, do_location_id, count(*) AS trips
    FROM route_trips
    WHERE pu_location_id <> do_location_id
    GROUP BY ALL
),
links AS (
    SELECT pu_location_id AS location_id, first(do_location_id ORDER BY trips DESC, do_location_id) AS main_destination
    FROM routes
    GROUP BY ALL
),
neighbours(here, there) AS (
    SELECT location_id, main_destination FROM links UNION SELECT main_destination, location_id FROM links
),
reached(location_id, here) AS (
    SELECT DISTINCT zone_id, zone_id FROM (SELECT unnest([pu_location_id, do_location_id]) AS zone_id FROM routes)
    UNION
    SELECT location_id, there FROM reached JOIN neighbours USING (here)
)
SELECT location_id, main_destination, min(here) AS catchment_id, count(*) AS catchment_size
FROM reached LEFT JOIN links USING (location_id)
GROUP BY ALL
