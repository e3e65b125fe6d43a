-- needs: versions_delivery_agent
-- Mean versions per agent.
SELECT CASE WHEN COUNT(*) = 0 THEN NULL ELSE CAST(CAST((2 * SUM(n) * 100 + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_changes_per_agent
FROM (SELECT delivery_agent_id, COUNT(*) AS n FROM versions_delivery_agent GROUP BY delivery_agent_id)
