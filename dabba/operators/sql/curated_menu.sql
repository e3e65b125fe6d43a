-- needs: batch_menu
-- Curated menu after applying every load batch in order (without _sk).
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY menu_id ORDER BY _copy_data_ts DESC) AS _last,
            row_number() OVER (PARTITION BY menu_id ORDER BY _copy_data_ts) AS _first
  FROM batch_menu
)
SELECT l.menu_id, l.restaurant_id_fk, l.item_name, l.description, l.price, l.category, l.availability, l.item_type, l.created_dt, l.modified_dt, l._stg_file_name, l._copy_data_ts
FROM ranked l JOIN ranked f ON l.menu_id = f.menu_id AND f._first = 1
WHERE l._last = 1
