-- needs: batch_customer_address
-- Curated customer_address after applying every load batch in order (without _sk).
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY address_id ORDER BY _copy_data_ts DESC) AS _last,
            row_number() OVER (PARTITION BY address_id ORDER BY _copy_data_ts) AS _first
  FROM batch_customer_address
)
SELECT l.address_id, f.customer_id_fk, l.flat_no, l.house_no, l.floor, l.building, l.landmark, l.locality, l.city, l.state, l.pincode, l.coordinates, l.primary_flag, l.address_type, l.created_date, l.modified_date, l._stg_file_name, l._copy_data_ts
FROM ranked l JOIN ranked f ON l.address_id = f.address_id AND f._first = 1
WHERE l._last = 1
