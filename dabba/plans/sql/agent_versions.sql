-- needs: versions_delivery_agent
-- Versions per agent.
SELECT delivery_agent_id, COUNT(*) AS total_versions FROM versions_delivery_agent  GROUP BY delivery_agent_id
