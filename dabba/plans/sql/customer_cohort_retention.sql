-- needs: order_item_fact_rows
-- Customers of each first-order month who order in each later month.
WITH lines AS (
  SELECT customer_id, order_date, subtotal, MIN(order_date) OVER (PARTITION BY customer_id) AS first_date
  FROM order_item_fact_rows WHERE delivery_status = 'Delivered' AND order_date IS NOT NULL
), sizes AS (
  SELECT strftime(first_date, '%Y-%m') AS cohort_month, COUNT(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY 1
), cells AS (
  SELECT strftime(first_date, '%Y-%m') AS cohort_month, CAST(datediff('month', first_date, order_date) AS INTEGER) AS months_since,
         COUNT(DISTINCT customer_id) AS active, SUM(subtotal) AS revenue
  FROM lines GROUP BY 1, 2
)
SELECT cohort_month, months_since, cohort_size, active AS active_customers,
       CAST(((2 * active * 10000 + cohort_size) // (2 * cohort_size)) * 0.01 AS DECIMAL(5,2)) AS retention_pct, revenue AS total_revenue
FROM cells JOIN sizes USING (cohort_month)
