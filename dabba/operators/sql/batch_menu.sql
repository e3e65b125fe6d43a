-- One typed row per key and load batch of raw_menu: the latest parsed
-- modified time (NULL lowest), then file time, file name and raw text.
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY menu_id, _copy_data_ts
      ORDER BY modified_dt DESC NULLS LAST, _stg_file_load_ts DESC, _stg_file_name DESC, raw_menu_id DESC NULLS LAST, raw_restaurant_id_fk DESC NULLS LAST, raw_item_name DESC NULLS LAST, raw_description DESC NULLS LAST, raw_price DESC NULLS LAST, raw_category DESC NULLS LAST, raw_availability DESC NULLS LAST, raw_item_type DESC NULLS LAST, raw_created_dt DESC NULLS LAST, raw_modified_dt DESC NULLS LAST) AS _rn
  FROM (
  SELECT
    TRY_CAST(ROUND(TRY_CAST(TRIM(menu_id) AS DECIMAL(38,10)), 0) AS BIGINT) AS menu_id,
    TRY_CAST(ROUND(TRY_CAST(TRIM(restaurant_id_fk) AS DECIMAL(38,10)), 0) AS BIGINT) AS restaurant_id_fk,
    TRIM(item_name) AS item_name,
    TRIM(description) AS description,
    TRY_CAST(TRIM(price) AS DECIMAL(10,2)) AS price,
    TRIM(category) AS category,
    CASE WHEN lower(availability) = 'true' THEN TRUE WHEN lower(availability) = 'false' THEN FALSE END AS availability,
    TRIM(item_type) AS item_type,
    CASE WHEN regexp_full_match(created_dt, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(created_dt AS TIMESTAMP) END AS created_dt,
    CASE WHEN regexp_full_match(modified_dt, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(modified_dt AS TIMESTAMP) END AS modified_dt,
    menu_id AS raw_menu_id,
    restaurant_id_fk AS raw_restaurant_id_fk,
    item_name AS raw_item_name,
    description AS raw_description,
    price AS raw_price,
    category AS raw_category,
    availability AS raw_availability,
    item_type AS raw_item_type,
    created_dt AS raw_created_dt,
    modified_dt AS raw_modified_dt,
    _stg_file_name, _stg_file_load_ts, _stg_file_md5, _copy_data_ts
  FROM raw_menu
  ) WHERE menu_id IS NOT NULL
) WHERE _rn = 1
