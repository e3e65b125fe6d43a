-- needs: batch_customer
-- Type-2 history of customer (without the version key): a version opens at
-- a key's first batch and at every batch whose tracked columns differ.
WITH states AS (
  SELECT customer_id, name, mobile, email, login_by_using, gender, dob, anniversary, preferences, _copy_data_ts
  FROM batch_customer
), opened AS (
  SELECT *, (row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR mobile IS DISTINCT FROM lag(mobile) OVER w OR email IS DISTINCT FROM lag(email) OVER w OR login_by_using IS DISTINCT FROM lag(login_by_using) OVER w OR gender IS DISTINCT FROM lag(gender) OVER w OR dob IS DISTINCT FROM lag(dob) OVER w OR anniversary IS DISTINCT FROM lag(anniversary) OVER w OR preferences IS DISTINCT FROM lag(preferences) OVER w) AS _opens
  FROM states
  WINDOW w AS (PARTITION BY customer_id ORDER BY _copy_data_ts)
)
SELECT customer_id, name, mobile, email, login_by_using, gender, dob, anniversary, preferences,
       _copy_data_ts AS eff_start_date,
       lead(_copy_data_ts) OVER (PARTITION BY customer_id ORDER BY _copy_data_ts) AS eff_end_date,
       lead(_copy_data_ts) OVER (PARTITION BY customer_id ORDER BY _copy_data_ts) IS NULL AS is_current
FROM opened WHERE _opens
