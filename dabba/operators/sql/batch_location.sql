-- One typed row per key and load batch of raw_location: the latest parsed
-- modified time (NULL lowest), then file time, file name and raw text.
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY location_id, _copy_data_ts
      ORDER BY modified_ts DESC NULLS LAST, _stg_file_load_ts DESC, _stg_file_name DESC, raw_location_id DESC NULLS LAST, raw_city DESC NULLS LAST, raw_state DESC NULLS LAST, raw_zip_code DESC NULLS LAST, raw_active_flag DESC NULLS LAST, raw_created_date DESC NULLS LAST, raw_modified_date DESC NULLS LAST) AS _rn
  FROM (
  SELECT
    TRY_CAST(ROUND(TRY_CAST(TRIM(location_id) AS DECIMAL(38,10)), 0) AS BIGINT) AS location_id,
    city AS city,
    state AS state,
    zip_code AS zip_code,
    active_flag AS active_flag,
    CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(created_date AS TIMESTAMP) END AS created_ts,
    CASE WHEN regexp_full_match(modified_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(modified_date AS TIMESTAMP) END AS modified_ts,
    CASE state WHEN 'Dhaka' THEN 'DH' WHEN 'Chattogram' THEN 'CTG' WHEN 'Sylhet' THEN 'SYL' WHEN 'Khulna' THEN 'KHU' WHEN 'Rajshahi' THEN 'RAJ' END AS state_code,
    FALSE AS is_union_territory,
    COALESCE(state = 'Dhaka' AND city = 'Dhaka', FALSE) AS capital_city_flag,
    CASE WHEN city IN ('Dhaka', 'Chattogram') THEN 'Tier-1' WHEN city IN ('Khulna', 'Rajshahi', 'Sylhet') THEN 'Tier-2' ELSE 'Tier-3' END AS city_tier,
    location_id AS raw_location_id,
    city AS raw_city,
    state AS raw_state,
    zip_code AS raw_zip_code,
    active_flag AS raw_active_flag,
    created_date AS raw_created_date,
    modified_date AS raw_modified_date,
    _stg_file_name, _stg_file_load_ts, _stg_file_md5, _copy_data_ts
  FROM raw_location
  ) WHERE location_id IS NOT NULL
) WHERE _rn = 1
