-- One typed row per key and load batch of raw_order_item: the latest parsed
-- modified time (NULL lowest), then file time, file name and raw text.
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY order_item_id, order_id_fk, menu_id_fk, _copy_data_ts
      ORDER BY modified_dt DESC NULLS LAST, _stg_file_load_ts DESC, _stg_file_name DESC, raw_order_item_id DESC NULLS LAST, raw_order_id_fk DESC NULLS LAST, raw_menu_id_fk DESC NULLS LAST, raw_quantity DESC NULLS LAST, raw_price DESC NULLS LAST, raw_subtotal DESC NULLS LAST, raw_created_dt DESC NULLS LAST, raw_modified_dt DESC NULLS LAST) AS _rn
  FROM (
  SELECT
    TRY_CAST(ROUND(TRY_CAST(TRIM(order_item_id) AS DECIMAL(38,10)), 0) AS BIGINT) AS order_item_id,
    TRY_CAST(ROUND(TRY_CAST(TRIM(order_id_fk) AS DECIMAL(38,10)), 0) AS BIGINT) AS order_id_fk,
    TRY_CAST(ROUND(TRY_CAST(TRIM(menu_id_fk) AS DECIMAL(38,10)), 0) AS BIGINT) AS menu_id_fk,
    TRY_CAST(TRIM(quantity) AS DECIMAL(10,2)) AS quantity,
    TRY_CAST(TRIM(price) AS DECIMAL(10,2)) AS price,
    TRY_CAST(TRIM(subtotal) AS DECIMAL(10,2)) AS subtotal,
    CASE WHEN regexp_full_match(created_dt, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(created_dt AS TIMESTAMP) END AS created_dt,
    CASE WHEN regexp_full_match(modified_dt, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(modified_dt AS TIMESTAMP) END AS modified_dt,
    order_item_id AS raw_order_item_id,
    order_id_fk AS raw_order_id_fk,
    menu_id_fk AS raw_menu_id_fk,
    quantity AS raw_quantity,
    price AS raw_price,
    subtotal AS raw_subtotal,
    created_dt AS raw_created_dt,
    modified_dt AS raw_modified_dt,
    _stg_file_name, _stg_file_load_ts, _stg_file_md5, _copy_data_ts
  FROM raw_order_item
  ) WHERE order_item_id IS NOT NULL AND order_id_fk IS NOT NULL AND menu_id_fk IS NOT NULL
) WHERE _rn = 1
