-- needs: versions_delivery_agent
-- Phones held by two or more current agents.
SELECT phone, COUNT(DISTINCT delivery_agent_id) AS agent_count
FROM versions_delivery_agent WHERE is_current AND phone IS NOT NULL
GROUP BY phone HAVING COUNT(DISTINCT delivery_agent_id) > 1
