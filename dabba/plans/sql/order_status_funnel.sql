-- needs: curated_orders
-- Per order month, curated orders by status and their share of the month.
SELECT month, status, orders,
       CAST(CAST((2 * orders * 10000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS percentage
FROM (SELECT strftime(CAST(order_date AS DATE), '%Y-%m') AS month, status, COUNT(*) AS orders,
             SUM(COUNT(*)) OVER (PARTITION BY strftime(CAST(order_date AS DATE), '%Y-%m')) AS total
      FROM curated_orders GROUP BY 1, 2)
