-- needs: batch_customer_address
-- Type-2 history of customer_address (without the version key): a version opens at
-- a key's first batch and at every batch whose tracked columns differ.
WITH states AS (
  SELECT address_id, first_value(customer_id_fk) OVER (PARTITION BY address_id ORDER BY _copy_data_ts) AS customer_id_fk, flat_no, house_no, floor, building, landmark, locality, city, state, pincode, coordinates, primary_flag, address_type, _copy_data_ts
  FROM batch_customer_address
), opened AS (
  SELECT *, (row_number() OVER w = 1 OR customer_id_fk IS DISTINCT FROM lag(customer_id_fk) OVER w OR flat_no IS DISTINCT FROM lag(flat_no) OVER w OR house_no IS DISTINCT FROM lag(house_no) OVER w OR floor IS DISTINCT FROM lag(floor) OVER w OR building IS DISTINCT FROM lag(building) OVER w OR landmark IS DISTINCT FROM lag(landmark) OVER w OR locality IS DISTINCT FROM lag(locality) OVER w OR city IS DISTINCT FROM lag(city) OVER w OR state IS DISTINCT FROM lag(state) OVER w OR pincode IS DISTINCT FROM lag(pincode) OVER w OR coordinates IS DISTINCT FROM lag(coordinates) OVER w OR primary_flag IS DISTINCT FROM lag(primary_flag) OVER w OR address_type IS DISTINCT FROM lag(address_type) OVER w) AS _opens
  FROM states
  WINDOW w AS (PARTITION BY address_id ORDER BY _copy_data_ts)
)
SELECT address_id, customer_id_fk, flat_no, house_no, floor, building, landmark, locality, city, state, pincode, coordinates, primary_flag, address_type,
       _copy_data_ts AS eff_start_date,
       lead(_copy_data_ts) OVER (PARTITION BY address_id ORDER BY _copy_data_ts) AS eff_end_date,
       lead(_copy_data_ts) OVER (PARTITION BY address_id ORDER BY _copy_data_ts) IS NULL AS is_current
FROM opened WHERE _opens
