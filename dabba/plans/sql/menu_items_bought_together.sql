-- needs: order_item_fact_rows, curated_menu
-- Pairs of menu items that share an order.
WITH items AS (
  SELECT DISTINCT order_id, menu_id FROM order_item_fact_rows WHERE menu_id IS NOT NULL
), single AS (
  SELECT menu_id, COUNT(*) AS orders FROM items GROUP BY 1
), pairs AS (
  SELECT a.menu_id AS menu_id_a, b.menu_id AS menu_id_b, COUNT(*) AS orders_together
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.menu_id < b.menu_id GROUP BY 1, 2
)
SELECT menu_id_a, menu_id_b, ma.item_name AS item_name_a, mb.item_name AS item_name_b, orders_together,
       a.orders AS orders_a, b.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM items) / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs
JOIN single a ON a.menu_id = menu_id_a JOIN single b ON b.menu_id = menu_id_b
LEFT JOIN curated_menu ma ON ma.menu_id = menu_id_a LEFT JOIN curated_menu mb ON mb.menu_id = menu_id_b
