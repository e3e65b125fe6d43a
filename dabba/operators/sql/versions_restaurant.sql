-- needs: batch_restaurant
-- Type-2 history of restaurant (without the version key): a version opens at
-- a key's first batch and at every batch whose tracked columns differ.
WITH states AS (
  SELECT restaurant_id, name, cuisine_type, pricing_for_two, restaurant_phone, operating_hours, location_id_fk, active_flag, open_status, locality, restaurant_address, latitude, longitude, _copy_data_ts
  FROM batch_restaurant
), opened AS (
  SELECT *, (row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR cuisine_type IS DISTINCT FROM lag(cuisine_type) OVER w OR pricing_for_two IS DISTINCT FROM lag(pricing_for_two) OVER w OR restaurant_phone IS DISTINCT FROM lag(restaurant_phone) OVER w OR operating_hours IS DISTINCT FROM lag(operating_hours) OVER w OR location_id_fk IS DISTINCT FROM lag(location_id_fk) OVER w OR active_flag IS DISTINCT FROM lag(active_flag) OVER w OR open_status IS DISTINCT FROM lag(open_status) OVER w OR locality IS DISTINCT FROM lag(locality) OVER w OR restaurant_address IS DISTINCT FROM lag(restaurant_address) OVER w OR latitude IS DISTINCT FROM lag(latitude) OVER w OR longitude IS DISTINCT FROM lag(longitude) OVER w) AS _opens
  FROM states
  WINDOW w AS (PARTITION BY restaurant_id ORDER BY _copy_data_ts)
)
SELECT restaurant_id, name, cuisine_type, pricing_for_two, restaurant_phone, operating_hours, location_id_fk, active_flag, open_status, locality, restaurant_address, latitude, longitude,
       _copy_data_ts AS eff_start_date,
       lead(_copy_data_ts) OVER (PARTITION BY restaurant_id ORDER BY _copy_data_ts) AS eff_end_date,
       lead(_copy_data_ts) OVER (PARTITION BY restaurant_id ORDER BY _copy_data_ts) IS NULL AS is_current
FROM opened WHERE _opens
