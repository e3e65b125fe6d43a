-- needs: batch_order_item
-- Curated order_item after applying every load batch in order (without _sk).
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_item_id, order_id_fk, menu_id_fk ORDER BY _copy_data_ts DESC) AS _last,
            row_number() OVER (PARTITION BY order_item_id, order_id_fk, menu_id_fk ORDER BY _copy_data_ts) AS _first
  FROM batch_order_item
)
SELECT l.order_item_id, l.order_id_fk, l.menu_id_fk, l.quantity, l.price, l.subtotal, l.created_dt, l.modified_dt, l._stg_file_name, l._copy_data_ts
FROM ranked l JOIN ranked f ON l.order_item_id = f.order_item_id AND l.order_id_fk = f.order_id_fk AND l.menu_id_fk = f.menu_id_fk AND f._first = 1
WHERE l._last = 1
