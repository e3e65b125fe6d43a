-- needs: versions_location
-- Share of current locations per city tier.
SELECT city_tier, n AS location_count, CAST(CAST((2 * n * 10000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS percentage
FROM (SELECT city_tier, COUNT(*) AS n, SUM(COUNT(*)) OVER () AS total FROM versions_location WHERE is_current GROUP BY city_tier)
