SELECT *, row_number() OVER (ORDER BY round(total_spent, 2) DESC, pu_location_id NULLS LAST)::INT AS row_rank
FROM valuable_zones
