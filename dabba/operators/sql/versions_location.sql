-- needs: batch_location
-- Type-2 history of location (without the version key): a version opens at
-- a key's first batch and at every batch whose tracked columns differ.
WITH states AS (
  SELECT location_id, city, state, state_code, first_value(is_union_territory) OVER (PARTITION BY location_id ORDER BY _copy_data_ts) AS is_union_territory, capital_city_flag, city_tier, zip_code, active_flag, _copy_data_ts
  FROM batch_location
), opened AS (
  SELECT *, (row_number() OVER w = 1 OR city IS DISTINCT FROM lag(city) OVER w OR state IS DISTINCT FROM lag(state) OVER w OR state_code IS DISTINCT FROM lag(state_code) OVER w OR is_union_territory IS DISTINCT FROM lag(is_union_territory) OVER w OR capital_city_flag IS DISTINCT FROM lag(capital_city_flag) OVER w OR city_tier IS DISTINCT FROM lag(city_tier) OVER w OR zip_code IS DISTINCT FROM lag(zip_code) OVER w OR active_flag IS DISTINCT FROM lag(active_flag) OVER w) AS _opens
  FROM states
  WINDOW w AS (PARTITION BY location_id ORDER BY _copy_data_ts)
)
SELECT location_id, city, state, state_code, is_union_territory, capital_city_flag, city_tier, zip_code, active_flag,
       _copy_data_ts AS eff_start_date,
       lead(_copy_data_ts) OVER (PARTITION BY location_id ORDER BY _copy_data_ts) AS eff_end_date,
       lead(_copy_data_ts) OVER (PARTITION BY location_id ORDER BY _copy_data_ts) IS NULL AS is_current
FROM opened WHERE _opens
