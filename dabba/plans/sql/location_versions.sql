-- needs: versions_location
-- Versions per location.
SELECT location_id, COUNT(*) AS total_versions FROM versions_location  GROUP BY location_id
