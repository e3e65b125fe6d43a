-- One typed row per key and load batch of raw_delivery: the latest parsed
-- modified time (NULL lowest), then file time, file name and raw text.
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY delivery_id, order_id_fk, delivery_agent_id_fk, _copy_data_ts
      ORDER BY modified_date DESC NULLS LAST, _stg_file_load_ts DESC, _stg_file_name DESC, raw_delivery_id DESC NULLS LAST, raw_order_id_fk DESC NULLS LAST, raw_delivery_agent_id_fk DESC NULLS LAST, raw_delivery_status DESC NULLS LAST, raw_estimated_time DESC NULLS LAST, raw_customer_address_id_fk DESC NULLS LAST, raw_delivery_date DESC NULLS LAST, raw_created_date DESC NULLS LAST, raw_modified_date DESC NULLS LAST) AS _rn
  FROM (
  SELECT
    TRY_CAST(ROUND(TRY_CAST(TRIM(delivery_id) AS DECIMAL(38,10)), 0) AS BIGINT) AS delivery_id,
    TRY_CAST(ROUND(TRY_CAST(TRIM(order_id_fk) AS DECIMAL(38,10)), 0) AS BIGINT) AS order_id_fk,
    TRY_CAST(ROUND(TRY_CAST(TRIM(delivery_agent_id_fk) AS DECIMAL(38,10)), 0) AS BIGINT) AS delivery_agent_id_fk,
    delivery_status AS delivery_status,
    estimated_time AS estimated_time,
    TRY_CAST(ROUND(TRY_CAST(TRIM(customer_address_id_fk) AS DECIMAL(38,10)), 0) AS BIGINT) AS customer_address_id_fk,
    CASE WHEN regexp_full_match(delivery_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(delivery_date AS TIMESTAMP) END AS delivery_date,
    CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(created_date AS TIMESTAMP) END AS created_date,
    CASE WHEN regexp_full_match(modified_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(modified_date AS TIMESTAMP) END AS modified_date,
    delivery_id AS raw_delivery_id,
    order_id_fk AS raw_order_id_fk,
    delivery_agent_id_fk AS raw_delivery_agent_id_fk,
    delivery_status AS raw_delivery_status,
    estimated_time AS raw_estimated_time,
    customer_address_id_fk AS raw_customer_address_id_fk,
    delivery_date AS raw_delivery_date,
    created_date AS raw_created_date,
    modified_date AS raw_modified_date,
    _stg_file_name, _stg_file_load_ts, _stg_file_md5, _copy_data_ts
  FROM raw_delivery
  ) WHERE delivery_id IS NOT NULL AND order_id_fk IS NOT NULL AND delivery_agent_id_fk IS NOT NULL
) WHERE _rn = 1
