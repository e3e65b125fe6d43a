-- needs: batch_orders
-- Curated orders after applying every load batch in order (without _sk).
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _copy_data_ts DESC) AS _last,
            row_number() OVER (PARTITION BY order_id ORDER BY _copy_data_ts) AS _first
  FROM batch_orders
)
SELECT l.order_id, f.customer_id_fk, f.restaurant_id_fk, f.order_date, l.total_amount, l.status, l.payment_method, f.created_dt, l.modified_dt, l._stg_file_name, l._copy_data_ts
FROM ranked l JOIN ranked f ON l.order_id = f.order_id AND f._first = 1
WHERE l._last = 1
