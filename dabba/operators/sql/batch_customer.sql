-- One typed row per key and load batch of raw_customer: the latest parsed
-- modified time (NULL lowest), then file time, file name and raw text.
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY customer_id, _copy_data_ts
      ORDER BY modified_date DESC NULLS LAST, _stg_file_load_ts DESC, _stg_file_name DESC, raw_customer_id DESC NULLS LAST, raw_name DESC NULLS LAST, raw_mobile DESC NULLS LAST, raw_email DESC NULLS LAST, raw_login_by_using DESC NULLS LAST, raw_gender DESC NULLS LAST, raw_dob DESC NULLS LAST, raw_anniversary DESC NULLS LAST, raw_preferences DESC NULLS LAST, raw_created_date DESC NULLS LAST, raw_modified_date DESC NULLS LAST) AS _rn
  FROM (
  SELECT
    TRY_CAST(ROUND(TRY_CAST(TRIM(customer_id) AS DECIMAL(38,10)), 0) AS BIGINT) AS customer_id,
    name AS name,
    mobile AS mobile,
    email AS email,
    login_by_using AS login_by_using,
    gender AS gender,
    CASE WHEN regexp_full_match(dob, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(dob AS DATE) END AS dob,
    CASE WHEN regexp_full_match(anniversary, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(anniversary AS DATE) END AS anniversary,
    preferences AS preferences,
    CASE WHEN regexp_full_match(created_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(created_date AS TIMESTAMP) END AS created_date,
    CASE WHEN regexp_full_match(modified_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(modified_date AS TIMESTAMP) END AS modified_date,
    customer_id AS raw_customer_id,
    name AS raw_name,
    mobile AS raw_mobile,
    email AS raw_email,
    login_by_using AS raw_login_by_using,
    gender AS raw_gender,
    dob AS raw_dob,
    anniversary AS raw_anniversary,
    preferences AS raw_preferences,
    created_date AS raw_created_date,
    modified_date AS raw_modified_date,
    _stg_file_name, _stg_file_load_ts, _stg_file_md5, _copy_data_ts
  FROM raw_customer
  ) WHERE customer_id IS NOT NULL
) WHERE _rn = 1
