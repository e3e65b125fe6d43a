-- Fields 1, 4, 5 and 6 of the latest orders load.
SELECT order_id, order_date, total_amount, status FROM raw_orders
WHERE _copy_data_ts = (SELECT MAX(_copy_data_ts) FROM raw_orders)
