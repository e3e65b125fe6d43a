-- One typed row per key and load batch of raw_restaurant: the latest parsed
-- modified time (NULL lowest), then file time, file name and raw text.
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY restaurant_id, _copy_data_ts
      ORDER BY modified_dt DESC NULLS LAST, _stg_file_load_ts DESC, _stg_file_name DESC, raw_restaurant_id DESC NULLS LAST, raw_name DESC NULLS LAST, raw_cuisine_type DESC NULLS LAST, raw_pricing_for_two DESC NULLS LAST, raw_restaurant_phone DESC NULLS LAST, raw_operating_hours DESC NULLS LAST, raw_location_id_fk DESC NULLS LAST, raw_active_flag DESC NULLS LAST, raw_open_status DESC NULLS LAST, raw_locality DESC NULLS LAST, raw_restaurant_address DESC NULLS LAST, raw_latitude DESC NULLS LAST, raw_longitude DESC NULLS LAST, raw_created_dt DESC NULLS LAST, raw_modified_dt DESC NULLS LAST) AS _rn
  FROM (
  SELECT
    TRY_CAST(ROUND(TRY_CAST(TRIM(restaurant_id) AS DECIMAL(38,10)), 0) AS BIGINT) AS restaurant_id,
    name AS name,
    cuisine_type AS cuisine_type,
    TRY_CAST(TRIM(pricing_for_two) AS DECIMAL(10,2)) AS pricing_for_two,
    restaurant_phone AS restaurant_phone,
    operating_hours AS operating_hours,
    TRY_CAST(ROUND(TRY_CAST(TRIM(location_id_fk) AS DECIMAL(38,10)), 0) AS BIGINT) AS location_id_fk,
    active_flag AS active_flag,
    open_status AS open_status,
    locality AS locality,
    restaurant_address AS restaurant_address,
    TRY_CAST(TRIM(latitude) AS DECIMAL(9,6)) AS latitude,
    TRY_CAST(TRIM(longitude) AS DECIMAL(9,6)) AS longitude,
    CASE WHEN regexp_full_match(created_dt, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(created_dt AS TIMESTAMP) END AS created_dt,
    CASE WHEN regexp_full_match(modified_dt, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(modified_dt AS TIMESTAMP) END AS modified_dt,
    restaurant_id AS raw_restaurant_id,
    name AS raw_name,
    cuisine_type AS raw_cuisine_type,
    pricing_for_two AS raw_pricing_for_two,
    restaurant_phone AS raw_restaurant_phone,
    operating_hours AS raw_operating_hours,
    location_id_fk AS raw_location_id_fk,
    active_flag AS raw_active_flag,
    open_status AS raw_open_status,
    locality AS raw_locality,
    restaurant_address AS raw_restaurant_address,
    latitude AS raw_latitude,
    longitude AS raw_longitude,
    created_dt AS raw_created_dt,
    modified_dt AS raw_modified_dt,
    _stg_file_name, _stg_file_load_ts, _stg_file_md5, _copy_data_ts
  FROM raw_restaurant
  ) WHERE restaurant_id IS NOT NULL
) WHERE _rn = 1
