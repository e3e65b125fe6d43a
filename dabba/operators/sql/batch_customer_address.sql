-- One typed row per key and load batch of raw_customer_address: the latest parsed
-- modified time (NULL lowest), then file time, file name and raw text.
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY address_id, _copy_data_ts
      ORDER BY modified_date DESC NULLS LAST, _stg_file_load_ts DESC, _stg_file_name DESC, raw_address_id DESC NULLS LAST, raw_customer_id_fk DESC NULLS LAST, raw_flat_no DESC NULLS LAST, raw_house_no DESC NULLS LAST, raw_floor DESC NULLS LAST, raw_building DESC NULLS LAST, raw_landmark DESC NULLS LAST, raw_locality DESC NULLS LAST, raw_city DESC NULLS LAST, raw_state DESC NULLS LAST, raw_pincode DESC NULLS LAST, raw_coordinates DESC NULLS LAST, raw_primary_flag DESC NULLS LAST, raw_address_type DESC NULLS LAST, raw_created_date DESC NULLS LAST, raw_modified_date DESC NULLS LAST) AS _rn
  FROM (
  SELECT
    TRY_CAST(ROUND(TRY_CAST(TRIM(address_id) AS DECIMAL(38,10)), 0) AS BIGINT) AS address_id,
    TRY_CAST(ROUND(TRY_CAST(TRIM(customer_id_fk) AS DECIMAL(38,10)), 0) AS BIGINT) AS customer_id_fk,
    flat_no AS flat_no,
    house_no AS house_no,
    floor AS floor,
    building AS building,
    landmark AS landmark,
    locality AS locality,
    city AS city,
    state AS state,
    pincode AS pincode,
    coordinates AS coordinates,
    primary_flag AS primary_flag,
    address_type AS address_type,
    CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(created_date AS TIMESTAMP) END AS created_date,
    CASE WHEN regexp_full_match(modified_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(modified_date AS TIMESTAMP) END AS modified_date,
    address_id AS raw_address_id,
    customer_id_fk AS raw_customer_id_fk,
    flat_no AS raw_flat_no,
    house_no AS raw_house_no,
    floor AS raw_floor,
    building AS raw_building,
    landmark AS raw_landmark,
    locality AS raw_locality,
    city AS raw_city,
    state AS raw_state,
    pincode AS raw_pincode,
    coordinates AS raw_coordinates,
    primary_flag AS raw_primary_flag,
    address_type AS raw_address_type,
    created_date AS raw_created_date,
    modified_date AS raw_modified_date,
    _stg_file_name, _stg_file_load_ts, _stg_file_md5, _copy_data_ts
  FROM raw_customer_address
  ) WHERE address_id IS NOT NULL
) WHERE _rn = 1
