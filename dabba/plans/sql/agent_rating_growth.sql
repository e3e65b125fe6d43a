-- needs: versions_delivery_agent
-- Ten agents with the widest rating range.
SELECT delivery_agent_id, MIN(rating) AS initial_rating, MAX(rating) AS latest_rating, MAX(rating) - MIN(rating) AS rating_growth FROM versions_delivery_agent GROUP BY delivery_agent_id
ORDER BY rating_growth DESC NULLS LAST, delivery_agent_id ASC NULLS FIRST LIMIT 10
