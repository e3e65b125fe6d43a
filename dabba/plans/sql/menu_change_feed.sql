-- needs: batch_menu
-- Net changes of the last load batch: a key's row in that batch against its
-- row in the key's previous batch.
WITH last AS (SELECT MAX(_copy_data_ts) AS ts FROM raw_menu),
seq AS (
  SELECT *, lag(_copy_data_ts) OVER (PARTITION BY menu_id ORDER BY _copy_data_ts) AS prev_ts FROM batch_menu
), after AS (
  SELECT s.* FROM seq s, last WHERE s._copy_data_ts = last.ts
), pairs AS (
  SELECT a.menu_id, a.prev_ts,
         a.restaurant_id_fk AS a_restaurant_id_fk, a.item_name AS a_item_name, a.description AS a_description,
         a.price AS a_price, a.category AS a_category, a.availability AS a_availability, a.item_type AS a_item_type,
         b.restaurant_id_fk AS b_restaurant_id_fk, b.item_name AS b_item_name, b.description AS b_description,
         b.price AS b_price, b.category AS b_category, b.availability AS b_availability, b.item_type AS b_item_type
  FROM after a LEFT JOIN batch_menu b ON b.menu_id = a.menu_id AND b._copy_data_ts = a.prev_ts
), changed AS (
  SELECT *, prev_ts IS NOT NULL AND (
    a_restaurant_id_fk IS DISTINCT FROM b_restaurant_id_fk OR a_item_name IS DISTINCT FROM b_item_name OR
    a_description IS DISTINCT FROM b_description OR a_price IS DISTINCT FROM b_price OR
    a_category IS DISTINCT FROM b_category OR a_availability IS DISTINCT FROM b_availability OR
    a_item_type IS DISTINCT FROM b_item_type) AS upd
  FROM pairs
)
SELECT menu_id, 'INSERT' AS _action, upd AS _is_update, a_restaurant_id_fk AS restaurant_id_fk, a_item_name AS item_name,
       a_description AS description, a_price AS price, a_category AS category, a_availability AS availability, a_item_type AS item_type
FROM changed WHERE prev_ts IS NULL OR upd
UNION ALL
SELECT menu_id, 'DELETE', TRUE, b_restaurant_id_fk, b_item_name, b_description, b_price, b_category, b_availability, b_item_type
FROM changed WHERE upd
