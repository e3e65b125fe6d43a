-- One typed row per key and load batch of raw_orders: the latest parsed
-- modified time (NULL lowest), then file time, file name and raw text.
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY order_id, _copy_data_ts
      ORDER BY modified_dt DESC NULLS LAST, _stg_file_load_ts DESC, _stg_file_name DESC, raw_order_id DESC NULLS LAST, raw_customer_id_fk DESC NULLS LAST, raw_restaurant_id_fk DESC NULLS LAST, raw_order_date DESC NULLS LAST, raw_total_amount DESC NULLS LAST, raw_status DESC NULLS LAST, raw_payment_method DESC NULLS LAST, raw_created_dt DESC NULLS LAST, raw_modified_dt DESC NULLS LAST) AS _rn
  FROM (
  SELECT
    TRY_CAST(ROUND(TRY_CAST(TRIM(order_id) AS DECIMAL(38,10)), 0) AS BIGINT) AS order_id,
    TRY_CAST(ROUND(TRY_CAST(TRIM(customer_id_fk) AS DECIMAL(38,10)), 0) AS BIGINT) AS customer_id_fk,
    TRY_CAST(ROUND(TRY_CAST(TRIM(restaurant_id_fk) AS DECIMAL(38,10)), 0) AS BIGINT) AS restaurant_id_fk,
    CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(order_date AS TIMESTAMP) END AS order_date,
    TRY_CAST(TRIM(total_amount) AS DECIMAL(10,2)) AS total_amount,
    status AS status,
    payment_method AS payment_method,
    CASE WHEN regexp_full_match(created_dt, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(created_dt AS TIMESTAMP) END AS created_dt,
    CASE WHEN regexp_full_match(modified_dt, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(modified_dt AS TIMESTAMP) END AS modified_dt,
    order_id AS raw_order_id,
    customer_id_fk AS raw_customer_id_fk,
    restaurant_id_fk AS raw_restaurant_id_fk,
    order_date AS raw_order_date,
    total_amount AS raw_total_amount,
    status AS raw_status,
    payment_method AS raw_payment_method,
    created_dt AS raw_created_dt,
    modified_dt AS raw_modified_dt,
    _stg_file_name, _stg_file_load_ts, _stg_file_md5, _copy_data_ts
  FROM raw_orders
  ) WHERE order_id IS NOT NULL
) WHERE _rn = 1
