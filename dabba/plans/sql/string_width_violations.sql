-- needs: curated_restaurant, curated_location
-- Values longer than declared widths, in characters.
SELECT 'restaurant' AS table_name, 'name' AS column_name, CAST(100 AS INTEGER) AS max_width, COUNT(*) FILTER (WHERE length(name) > 100) AS over_count FROM curated_restaurant
UNION ALL
SELECT 'restaurant' AS table_name, 'restaurant_phone' AS column_name, CAST(15 AS INTEGER) AS max_width, COUNT(*) FILTER (WHERE length(restaurant_phone) > 15) AS over_count FROM curated_restaurant
UNION ALL
SELECT 'restaurant' AS table_name, 'operating_hours' AS column_name, CAST(100 AS INTEGER) AS max_width, COUNT(*) FILTER (WHERE length(operating_hours) > 100) AS over_count FROM curated_restaurant
UNION ALL
SELECT 'restaurant' AS table_name, 'active_flag' AS column_name, CAST(10 AS INTEGER) AS max_width, COUNT(*) FILTER (WHERE length(active_flag) > 10) AS over_count FROM curated_restaurant
UNION ALL
SELECT 'restaurant' AS table_name, 'open_status' AS column_name, CAST(10 AS INTEGER) AS max_width, COUNT(*) FILTER (WHERE length(open_status) > 10) AS over_count FROM curated_restaurant
UNION ALL
SELECT 'restaurant' AS table_name, 'locality' AS column_name, CAST(100 AS INTEGER) AS max_width, COUNT(*) FILTER (WHERE length(locality) > 100) AS over_count FROM curated_restaurant
UNION ALL
SELECT 'location' AS table_name, 'city' AS column_name, CAST(100 AS INTEGER) AS max_width, COUNT(*) FILTER (WHERE length(city) > 100) AS over_count FROM curated_location
UNION ALL
SELECT 'location' AS table_name, 'state' AS column_name, CAST(100 AS INTEGER) AS max_width, COUNT(*) FILTER (WHERE length(state) > 100) AS over_count FROM curated_location
UNION ALL
SELECT 'location' AS table_name, 'state_code' AS column_name, CAST(3 AS INTEGER) AS max_width, COUNT(*) FILTER (WHERE length(state_code) > 3) AS over_count FROM curated_location
UNION ALL
SELECT 'location' AS table_name, 'zip_code' AS column_name, CAST(10 AS INTEGER) AS max_width, COUNT(*) FILTER (WHERE length(zip_code) > 10) AS over_count FROM curated_location
UNION ALL
SELECT 'location' AS table_name, 'active_flag' AS column_name, CAST(10 AS INTEGER) AS max_width, COUNT(*) FILTER (WHERE length(active_flag) > 10) AS over_count FROM curated_location
UNION ALL
SELECT 'location' AS table_name, 'city_tier' AS column_name, CAST(6 AS INTEGER) AS max_width, COUNT(*) FILTER (WHERE length(city_tier) > 6) AS over_count FROM curated_location
