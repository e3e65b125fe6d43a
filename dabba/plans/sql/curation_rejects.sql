-- Raw rows of leniently keyed feeds whose key does not parse.
SELECT 'raw_restaurant' AS feed, restaurant_id AS key_text, _stg_file_name, _copy_data_ts FROM raw_restaurant WHERE TRY_CAST(ROUND(TRY_CAST(TRIM(restaurant_id) AS DECIMAL(38,10)), 0) AS BIGINT) IS NULL
UNION ALL
SELECT 'raw_customer' AS feed, customer_id AS key_text, _stg_file_name, _copy_data_ts FROM raw_customer WHERE TRY_CAST(ROUND(TRY_CAST(TRIM(customer_id) AS DECIMAL(38,10)), 0) AS BIGINT) IS NULL
UNION ALL
SELECT 'raw_menu' AS feed, menu_id AS key_text, _stg_file_name, _copy_data_ts FROM raw_menu WHERE TRY_CAST(ROUND(TRY_CAST(TRIM(menu_id) AS DECIMAL(38,10)), 0) AS BIGINT) IS NULL
UNION ALL
SELECT 'raw_delivery_agent' AS feed, delivery_agent_id AS key_text, _stg_file_name, _copy_data_ts FROM raw_delivery_agent WHERE TRY_CAST(ROUND(TRY_CAST(TRIM(delivery_agent_id) AS DECIMAL(38,10)), 0) AS BIGINT) IS NULL
UNION ALL
SELECT 'raw_orders' AS feed, order_id AS key_text, _stg_file_name, _copy_data_ts FROM raw_orders WHERE TRY_CAST(ROUND(TRY_CAST(TRIM(order_id) AS DECIMAL(38,10)), 0) AS BIGINT) IS NULL
UNION ALL
SELECT 'raw_order_item' AS feed, order_item_id AS key_text, _stg_file_name, _copy_data_ts FROM raw_order_item WHERE TRY_CAST(ROUND(TRY_CAST(TRIM(order_item_id) AS DECIMAL(38,10)), 0) AS BIGINT) IS NULL OR TRY_CAST(ROUND(TRY_CAST(TRIM(order_id_fk) AS DECIMAL(38,10)), 0) AS BIGINT) IS NULL OR TRY_CAST(ROUND(TRY_CAST(TRIM(menu_id_fk) AS DECIMAL(38,10)), 0) AS BIGINT) IS NULL
