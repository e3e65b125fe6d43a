-- needs: batch_delivery
-- Curated delivery after applying every load batch in order (without _sk).
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY delivery_id, order_id_fk, delivery_agent_id_fk ORDER BY _copy_data_ts DESC) AS _last,
            row_number() OVER (PARTITION BY delivery_id, order_id_fk, delivery_agent_id_fk ORDER BY _copy_data_ts) AS _first
  FROM batch_delivery
)
SELECT l.delivery_id, l.order_id_fk, l.delivery_agent_id_fk, l.delivery_status, l.estimated_time, l.customer_address_id_fk, l.delivery_date, l.created_date, l.modified_date, l._stg_file_name, l._copy_data_ts
FROM ranked l JOIN ranked f ON l.delivery_id = f.delivery_id AND l.order_id_fk = f.order_id_fk AND l.delivery_agent_id_fk = f.delivery_agent_id_fk AND f._first = 1
WHERE l._last = 1
