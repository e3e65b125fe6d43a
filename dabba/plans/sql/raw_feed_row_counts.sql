-- Rows, rows after the 2024-12-31 cursor and distinct files per raw feed.
SELECT 'raw_location' AS feed, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE _copy_data_ts > TIMESTAMP '2024-12-31 00:00:00') AS pending_count, COUNT(DISTINCT _stg_file_name) AS file_count FROM raw_location
UNION ALL
SELECT 'raw_restaurant' AS feed, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE _copy_data_ts > TIMESTAMP '2024-12-31 00:00:00') AS pending_count, COUNT(DISTINCT _stg_file_name) AS file_count FROM raw_restaurant
UNION ALL
SELECT 'raw_customer' AS feed, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE _copy_data_ts > TIMESTAMP '2024-12-31 00:00:00') AS pending_count, COUNT(DISTINCT _stg_file_name) AS file_count FROM raw_customer
UNION ALL
SELECT 'raw_customer_address' AS feed, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE _copy_data_ts > TIMESTAMP '2024-12-31 00:00:00') AS pending_count, COUNT(DISTINCT _stg_file_name) AS file_count FROM raw_customer_address
UNION ALL
SELECT 'raw_menu' AS feed, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE _copy_data_ts > TIMESTAMP '2024-12-31 00:00:00') AS pending_count, COUNT(DISTINCT _stg_file_name) AS file_count FROM raw_menu
UNION ALL
SELECT 'raw_delivery_agent' AS feed, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE _copy_data_ts > TIMESTAMP '2024-12-31 00:00:00') AS pending_count, COUNT(DISTINCT _stg_file_name) AS file_count FROM raw_delivery_agent
UNION ALL
SELECT 'raw_orders' AS feed, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE _copy_data_ts > TIMESTAMP '2024-12-31 00:00:00') AS pending_count, COUNT(DISTINCT _stg_file_name) AS file_count FROM raw_orders
UNION ALL
SELECT 'raw_order_item' AS feed, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE _copy_data_ts > TIMESTAMP '2024-12-31 00:00:00') AS pending_count, COUNT(DISTINCT _stg_file_name) AS file_count FROM raw_order_item
UNION ALL
SELECT 'raw_delivery' AS feed, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE _copy_data_ts > TIMESTAMP '2024-12-31 00:00:00') AS pending_count, COUNT(DISTINCT _stg_file_name) AS file_count FROM raw_delivery
