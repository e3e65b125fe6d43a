-- needs: order_item_fact_rows
-- Delivered fact lines with calendar parts and subtotals in whole cents.
SELECT *, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(day(order_date) AS INTEGER) AS day, dayname(order_date) AS day_name,
       CASE WHEN dayname(order_date) IN ('Saturday', 'Sunday') THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       CAST(subtotal * 100 AS BIGINT) AS cents
FROM order_item_fact_rows WHERE delivery_status = 'Delivered'
