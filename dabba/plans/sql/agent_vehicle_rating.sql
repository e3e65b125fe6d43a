-- needs: versions_delivery_agent
-- Mean current rating per vehicle type.
SELECT vehicle_type, CAST(CASE WHEN COUNT(rating) = 0 THEN NULL
  ELSE CAST((2 * SUM(CAST(rating * 100 AS BIGINT)) + COUNT(rating)) // (2 * COUNT(rating)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(8,2)) AS avg_rating
FROM versions_delivery_agent WHERE is_current GROUP BY vehicle_type
