-- needs: batch_restaurant
-- Curated restaurant after applying every load batch in order (without _sk).
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY _copy_data_ts DESC) AS _last,
            row_number() OVER (PARTITION BY restaurant_id ORDER BY _copy_data_ts) AS _first
  FROM batch_restaurant
)
SELECT l.restaurant_id, l.name, l.cuisine_type, l.pricing_for_two, l.restaurant_phone, l.operating_hours, l.location_id_fk, l.active_flag, l.open_status, l.locality, l.restaurant_address, l.latitude, l.longitude, l.created_dt, l.modified_dt, l._stg_file_name, l._copy_data_ts
FROM ranked l JOIN ranked f ON l.restaurant_id = f.restaurant_id AND f._first = 1
WHERE l._last = 1
