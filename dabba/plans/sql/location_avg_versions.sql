-- needs: versions_location
-- Mean versions per location.
SELECT CASE WHEN COUNT(*) = 0 THEN NULL ELSE CAST(CAST((2 * SUM(n) * 100 + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_changes_per_location
FROM (SELECT location_id, COUNT(*) AS n FROM versions_location GROUP BY location_id)
