-- One typed row per key and load batch of raw_delivery_agent: the latest parsed
-- modified time (NULL lowest), then file time, file name and raw text.
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY delivery_agent_id, _copy_data_ts
      ORDER BY modified_dt DESC NULLS LAST, _stg_file_load_ts DESC, _stg_file_name DESC, raw_delivery_agent_id DESC NULLS LAST, raw_name DESC NULLS LAST, raw_phone DESC NULLS LAST, raw_vehicle_type DESC NULLS LAST, raw_location_id_fk DESC NULLS LAST, raw_status DESC NULLS LAST, raw_gender DESC NULLS LAST, raw_rating DESC NULLS LAST, raw_created_dt DESC NULLS LAST, raw_modified_dt DESC NULLS LAST) AS _rn
  FROM (
  SELECT
    TRY_CAST(ROUND(TRY_CAST(TRIM(delivery_agent_id) AS DECIMAL(38,10)), 0) AS BIGINT) AS delivery_agent_id,
    name AS name,
    phone AS phone,
    vehicle_type AS vehicle_type,
    TRY_CAST(ROUND(TRY_CAST(TRIM(location_id_fk) AS DECIMAL(38,10)), 0) AS BIGINT) AS location_id_fk,
    status AS status,
    gender AS gender,
    TRY_CAST(TRIM(rating) AS DECIMAL(4,2)) AS rating,
    CASE WHEN regexp_full_match(created_dt, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(created_dt AS TIMESTAMP) END AS created_dt,
    CASE WHEN regexp_full_match(modified_dt, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(modified_dt AS TIMESTAMP) END AS modified_dt,
    delivery_agent_id AS raw_delivery_agent_id,
    name AS raw_name,
    phone AS raw_phone,
    vehicle_type AS raw_vehicle_type,
    location_id_fk AS raw_location_id_fk,
    status AS raw_status,
    gender AS raw_gender,
    rating AS raw_rating,
    created_dt AS raw_created_dt,
    modified_dt AS raw_modified_dt,
    _stg_file_name, _stg_file_load_ts, _stg_file_md5, _copy_data_ts
  FROM raw_delivery_agent
  ) WHERE delivery_agent_id IS NOT NULL
) WHERE _rn = 1
