-- needs: order_item_fact_rows
-- The charged price of each fact line next to the menu price valid at the order's time.
WITH timed AS (
  SELECT f.order_item_id, f.order_id, f.menu_id, f.price, o.order_date AS order_time
  FROM order_item_fact_rows f LEFT JOIN curated_orders o USING (order_id)
), ranked AS (
  SELECT t.*, v.eff_start_date, v.price AS menu_price,
         row_number() OVER (PARTITION BY order_item_id, order_id
           ORDER BY v.eff_start_date <= CAST(t.order_time AS TIMESTAMPTZ) DESC,
                    CASE WHEN v.eff_start_date <= CAST(t.order_time AS TIMESTAMPTZ) THEN v.eff_start_date END DESC, v.eff_start_date) AS nth
  FROM timed t LEFT JOIN versions_menu v ON v.menu_id = t.menu_id AND t.order_time IS NOT NULL
)
SELECT order_item_id, order_id, menu_id, order_time, eff_start_date AS version_start, price, menu_price,
       price - menu_price AS price_gap
FROM ranked WHERE nth = 1
