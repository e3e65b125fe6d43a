-- needs: curated_orders, curated_order_item, curated_delivery, versions_customer, versions_customer_address, versions_restaurant, versions_location, versions_menu, versions_delivery_agent
-- Order-item fact rows (without the surrogate key): one line per item and
-- order, its order, one delivery per order and the current dimension rows.
WITH lines AS (
  SELECT order_item_id, order_id_fk AS order_id, menu_id_fk, quantity, price, subtotal FROM (
    SELECT *, row_number() OVER (PARTITION BY order_item_id, order_id_fk
      ORDER BY _copy_data_ts DESC, modified_dt DESC NULLS LAST, menu_id_fk DESC) AS rn
    FROM curated_order_item) WHERE rn = 1
), deliveries AS (
  SELECT order_id_fk AS order_id, delivery_agent_id_fk, delivery_status, estimated_time FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id_fk
      ORDER BY _copy_data_ts DESC, modified_date DESC NULLS LAST, delivery_id DESC, delivery_agent_id_fk DESC) AS rn
    FROM curated_delivery) WHERE rn = 1
), addresses AS (
  SELECT customer_id_fk AS customer_id, address_id AS customer_address_id FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id_fk
      ORDER BY CASE WHEN primary_flag IN ('Yes', 'Y') THEN 0 ELSE 1 END, address_id) AS rn
    FROM versions_customer_address WHERE is_current AND customer_id_fk IS NOT NULL) WHERE rn = 1
)
SELECT l.order_item_id, l.order_id, o.customer_id_fk AS customer_id, a.customer_address_id,
       o.restaurant_id_fk AS restaurant_id, r.location_id_fk AS location_id, l.menu_id_fk AS menu_id,
       d.delivery_agent_id_fk AS delivery_agent_id, CAST(o.order_date AS DATE) AS order_date,
       strftime(CAST(o.order_date AS DATE), '%Y-%m') AS order_month,
       CAST(ROUND(l.quantity, 0) AS BIGINT) AS quantity, l.price, l.subtotal,
       d.delivery_status, d.estimated_time
FROM lines l
JOIN curated_orders o ON o.order_id = l.order_id
JOIN deliveries d ON d.order_id = l.order_id
JOIN versions_customer c ON c.customer_id = o.customer_id_fk AND c.is_current
JOIN addresses a ON a.customer_id = o.customer_id_fk
JOIN versions_restaurant r ON r.restaurant_id = o.restaurant_id_fk AND r.is_current
JOIN versions_location loc ON loc.location_id = r.location_id_fk AND loc.is_current
JOIN versions_menu m ON m.menu_id = l.menu_id_fk AND m.is_current
JOIN versions_delivery_agent ag ON ag.delivery_agent_id = d.delivery_agent_id_fk AND ag.is_current
