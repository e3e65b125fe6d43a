-- needs: versions_delivery_agent
-- Current agents per status.
SELECT status, COUNT(*) AS agent_count FROM versions_delivery_agent WHERE is_current GROUP BY status
