-- needs: batch_menu
-- Type-2 history of menu (without the version key): a version opens at
-- a key's first batch and at every batch whose tracked columns differ.
WITH states AS (
  SELECT menu_id, restaurant_id_fk, item_name, description, price, category, availability, item_type, _copy_data_ts
  FROM batch_menu
), opened AS (
  SELECT *, (row_number() OVER w = 1 OR restaurant_id_fk IS DISTINCT FROM lag(restaurant_id_fk) OVER w OR item_name IS DISTINCT FROM lag(item_name) OVER w OR description IS DISTINCT FROM lag(description) OVER w OR price IS DISTINCT FROM lag(price) OVER w OR category IS DISTINCT FROM lag(category) OVER w OR availability IS DISTINCT FROM lag(availability) OVER w OR item_type IS DISTINCT FROM lag(item_type) OVER w) AS _opens
  FROM states
  WINDOW w AS (PARTITION BY menu_id ORDER BY _copy_data_ts)
)
SELECT menu_id, restaurant_id_fk, item_name, description, price, category, availability, item_type,
       _copy_data_ts AS eff_start_date,
       lead(_copy_data_ts) OVER (PARTITION BY menu_id ORDER BY _copy_data_ts) AS eff_end_date,
       lead(_copy_data_ts) OVER (PARTITION BY menu_id ORDER BY _copy_data_ts) IS NULL AS is_current
FROM opened WHERE _opens
