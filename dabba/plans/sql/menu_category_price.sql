-- needs: versions_menu
-- Mean current price per category.
SELECT category, CAST(CASE WHEN COUNT(price) = 0 THEN NULL
  ELSE CAST((2 * SUM(CAST(price * 100 AS BIGINT)) + COUNT(price)) // (2 * COUNT(price)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(14,2)) AS avg_price
FROM versions_menu WHERE is_current GROUP BY category
