-- Loads into raw orders since 2024-12-01: file, content key, load time, rows.
SELECT _stg_file_name, _stg_file_md5, _copy_data_ts, COUNT(*) AS row_count
FROM raw_orders WHERE _copy_data_ts >= TIMESTAMP '2024-12-01 00:00:00'
GROUP BY _stg_file_name, _stg_file_md5, _copy_data_ts
