-- needs: versions_location
-- Current capital-city locations.
SELECT COUNT(*) FILTER (WHERE capital_city_flag) AS capital_city_locations FROM versions_location WHERE is_current
