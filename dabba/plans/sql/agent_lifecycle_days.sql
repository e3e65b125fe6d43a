-- needs: versions_delivery_agent
-- Mean days a closed agent version stayed active.
SELECT delivery_agent_id, CAST(CASE WHEN SUM(d) >= 0 THEN CAST((2 * SUM(d) * 100 + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.01
  ELSE -CAST((2 * -SUM(d) * 100 + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(14,2)) AS avg_days_active
FROM (SELECT delivery_agent_id, date_diff('day', CAST(eff_start_date AS DATE), CAST(eff_end_date AS DATE)) AS d FROM versions_delivery_agent WHERE eff_end_date IS NOT NULL)
GROUP BY delivery_agent_id
