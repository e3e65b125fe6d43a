-- needs: revenue_monthly_by_restaurant
-- The ten restaurant names with the highest delivered revenue in June 2024.
SELECT restaurant_name, total_revenue, total_orders, avg_revenue_per_order, avg_revenue_per_item, max_order_value
FROM revenue_monthly_by_restaurant WHERE year = 2024 AND month = 6
ORDER BY total_revenue DESC NULLS LAST, restaurant_name ASC NULLS FIRST LIMIT 10
