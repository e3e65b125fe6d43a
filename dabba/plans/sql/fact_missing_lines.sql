-- needs: order_item_fact_rows
-- Curated order lines without a fact row, and what each lacks.
WITH lines AS (
  SELECT order_item_id, order_id_fk AS order_id, menu_id_fk AS menu_id, subtotal FROM curated_order_item
  QUALIFY row_number() OVER (PARTITION BY order_item_id, order_id_fk
    ORDER BY _copy_data_ts DESC, modified_dt DESC NULLS LAST, menu_id_fk DESC) = 1
), deliveries AS (
  SELECT order_id_fk AS order_id, delivery_agent_id_fk AS agent FROM curated_delivery
  QUALIFY row_number() OVER (PARTITION BY order_id_fk
    ORDER BY _copy_data_ts DESC, modified_date DESC NULLS LAST, delivery_id DESC, delivery_agent_id_fk DESC) = 1
)
SELECT l.*, list_filter([
    CASE WHEN o.order_id IS NULL THEN 'order' END,
    CASE WHEN o.order_id IS NOT NULL AND d.order_id IS NULL THEN 'delivery' END,
    CASE WHEN o.order_id IS NOT NULL AND c.customer_id IS NULL THEN 'customer' END,
    CASE WHEN c.customer_id IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM versions_customer_address a WHERE a.is_current AND a.customer_id_fk = c.customer_id) THEN 'customer_address' END,
    CASE WHEN o.order_id IS NOT NULL AND r.restaurant_id IS NULL THEN 'restaurant' END,
    CASE WHEN r.restaurant_id IS NOT NULL AND loc.location_id IS NULL THEN 'location' END,
    CASE WHEN m.menu_id IS NULL THEN 'menu' END,
    CASE WHEN o.order_id IS NOT NULL AND d.order_id IS NOT NULL AND ag.delivery_agent_id IS NULL THEN 'delivery_agent' END
  ], lambda x: x IS NOT NULL) AS missing_partners
FROM lines l
LEFT JOIN curated_orders o ON o.order_id = l.order_id
LEFT JOIN deliveries d ON d.order_id = l.order_id
LEFT JOIN versions_customer c ON c.customer_id = o.customer_id_fk AND c.is_current
LEFT JOIN versions_restaurant r ON r.restaurant_id = o.restaurant_id_fk AND r.is_current
LEFT JOIN versions_location loc ON loc.location_id = r.location_id_fk AND loc.is_current
LEFT JOIN versions_menu m ON m.menu_id = l.menu_id AND m.is_current
LEFT JOIN versions_delivery_agent ag ON ag.delivery_agent_id = d.agent AND ag.is_current
WHERE NOT EXISTS (SELECT 1 FROM order_item_fact_rows f WHERE f.order_item_id = l.order_item_id AND f.order_id = l.order_id)
