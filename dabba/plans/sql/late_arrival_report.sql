-- Rows of each raw feed and load day that arrived late or early.
WITH rows AS (
  SELECT 'raw_location' AS feed, created_date AS created, modified_date AS modified, _copy_data_ts AS loaded FROM raw_location
  UNION ALL SELECT 'raw_restaurant' AS feed, created_dt AS created, modified_dt AS modified, _copy_data_ts AS loaded FROM raw_restaurant
  UNION ALL SELECT 'raw_customer' AS feed, created_date AS created, modified_date AS modified, _copy_data_ts AS loaded FROM raw_customer
  UNION ALL SELECT 'raw_customer_address' AS feed, created_date AS created, modified_date AS modified, _copy_data_ts AS loaded FROM raw_customer_address
  UNION ALL SELECT 'raw_menu' AS feed, created_dt AS created, modified_dt AS modified, _copy_data_ts AS loaded FROM raw_menu
  UNION ALL SELECT 'raw_delivery_agent' AS feed, created_dt AS created, modified_dt AS modified, _copy_data_ts AS loaded FROM raw_delivery_agent
  UNION ALL SELECT 'raw_orders' AS feed, created_dt AS created, modified_dt AS modified, _copy_data_ts AS loaded FROM raw_orders
  UNION ALL SELECT 'raw_order_item' AS feed, created_dt AS created, modified_dt AS modified, _copy_data_ts AS loaded FROM raw_order_item
  UNION ALL SELECT 'raw_delivery' AS feed, created_date AS created, modified_date AS modified, _copy_data_ts AS loaded FROM raw_delivery
), timed AS (
  SELECT feed, loaded, COALESCE(
    CASE WHEN regexp_full_match(modified, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(modified AS TIMESTAMP) END,
    CASE WHEN regexp_full_match(created, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(created AS TIMESTAMP) END) AS time
  FROM rows
)
SELECT feed, CAST(loaded AS DATE) AS load_day, COUNT(*) AS row_count,
       COUNT(*) FILTER (time < loaded - INTERVAL 24 HOUR) AS late_count,
       COUNT(*) FILTER (time > loaded) AS early_count, COUNT(*) FILTER (time IS NULL) AS undated_count
FROM timed GROUP BY 1, 2
