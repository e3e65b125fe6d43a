-- Raw delivery rows loaded after the 2024-12-31 cursor.
SELECT * FROM raw_delivery WHERE _copy_data_ts > TIMESTAMP '2024-12-31 00:00:00'
