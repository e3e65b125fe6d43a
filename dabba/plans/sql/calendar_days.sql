-- needs: curated_orders
-- Days from the earliest curated order date to 2025-01-10.
SELECT CAST(d AS DATE) AS calendar_date FROM (
  SELECT CASE WHEN MIN(CAST(order_date AS DATE)) IS NULL OR MIN(CAST(order_date AS DATE)) > DATE '2025-01-10'
              THEN DATE '2025-01-10' ELSE MIN(CAST(order_date AS DATE)) END AS lo FROM curated_orders
), generate_series(lo, DATE '2025-01-10', INTERVAL 1 DAY) AS s(d)
