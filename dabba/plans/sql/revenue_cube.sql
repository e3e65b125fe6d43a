-- needs: order_item_fact_rows
-- Delivered revenue in every grouping of year, state and category.
WITH lines AS (
  SELECT CAST(year(f.order_date) AS INTEGER) AS year, l.state, m.category, f.order_id, f.subtotal
  FROM order_item_fact_rows f
  LEFT JOIN versions_location l ON l.location_id = f.location_id AND l.is_current
  LEFT JOIN versions_menu m ON m.menu_id = f.menu_id AND m.is_current
  WHERE f.delivery_status = 'Delivered' AND f.order_date IS NOT NULL
)
SELECT year, state, category, GROUPING(year) = 1 AS all_years, GROUPING(state) = 1 AS all_states,
       GROUPING(category) = 1 AS all_categories, SUM(subtotal) AS total_revenue,
       COUNT(DISTINCT order_id) AS total_orders, COUNT(*) AS line_count
FROM lines GROUP BY CUBE (year, state, category)
