-- needs: versions_delivery_agent
-- Share of current agents per gender.
SELECT gender, n AS agent_count, CAST(CAST((2 * n * 10000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS percentage
FROM (SELECT gender, COUNT(*) AS n, SUM(COUNT(*)) OVER () AS total FROM versions_delivery_agent WHERE is_current GROUP BY gender)
