-- needs: order_item_fact_rows, versions_customer, versions_customer_address, versions_restaurant, versions_location, versions_menu, versions_delivery_agent, calendar_days
-- Fact references without a dimension row (any version) or calendar day.
SELECT 'customer' AS reference, COUNT(*) AS orphan_count FROM order_item_fact_rows f WHERE f.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM versions_customer x WHERE x.customer_id = f.customer_id)
UNION ALL
SELECT 'customer_address' AS reference, COUNT(*) AS orphan_count FROM order_item_fact_rows f WHERE f.customer_address_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM versions_customer_address x WHERE x.address_id = f.customer_address_id)
UNION ALL
SELECT 'restaurant' AS reference, COUNT(*) AS orphan_count FROM order_item_fact_rows f WHERE f.restaurant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM versions_restaurant x WHERE x.restaurant_id = f.restaurant_id)
UNION ALL
SELECT 'location' AS reference, COUNT(*) AS orphan_count FROM order_item_fact_rows f WHERE f.location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM versions_location x WHERE x.location_id = f.location_id)
UNION ALL
SELECT 'menu' AS reference, COUNT(*) AS orphan_count FROM order_item_fact_rows f WHERE f.menu_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM versions_menu x WHERE x.menu_id = f.menu_id)
UNION ALL
SELECT 'delivery_agent' AS reference, COUNT(*) AS orphan_count FROM order_item_fact_rows f WHERE f.delivery_agent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM versions_delivery_agent x WHERE x.delivery_agent_id = f.delivery_agent_id)
UNION ALL
SELECT 'date' AS reference, COUNT(*) AS orphan_count FROM order_item_fact_rows f WHERE f.order_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar_days x WHERE x.calendar_date = f.order_date)
