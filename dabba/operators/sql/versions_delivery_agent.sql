-- needs: batch_delivery_agent
-- Type-2 history of delivery_agent (without the version key): a version opens at
-- a key's first batch and at every batch whose tracked columns differ.
WITH states AS (
  SELECT delivery_agent_id, first_value(name) OVER (PARTITION BY delivery_agent_id ORDER BY _copy_data_ts) AS name, phone, vehicle_type, location_id_fk, status, gender, rating, _copy_data_ts
  FROM batch_delivery_agent
), opened AS (
  SELECT *, (row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR phone IS DISTINCT FROM lag(phone) OVER w OR vehicle_type IS DISTINCT FROM lag(vehicle_type) OVER w OR location_id_fk IS DISTINCT FROM lag(location_id_fk) OVER w OR status IS DISTINCT FROM lag(status) OVER w OR gender IS DISTINCT FROM lag(gender) OVER w OR rating IS DISTINCT FROM lag(rating) OVER w) AS _opens
  FROM states
  WINDOW w AS (PARTITION BY delivery_agent_id ORDER BY _copy_data_ts)
)
SELECT delivery_agent_id, name, phone, vehicle_type, location_id_fk, status, gender, rating,
       _copy_data_ts AS eff_start_date,
       lead(_copy_data_ts) OVER (PARTITION BY delivery_agent_id ORDER BY _copy_data_ts) AS eff_end_date,
       lead(_copy_data_ts) OVER (PARTITION BY delivery_agent_id ORDER BY _copy_data_ts) IS NULL AS is_current
FROM opened WHERE _opens
