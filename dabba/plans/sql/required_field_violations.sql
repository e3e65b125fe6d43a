-- needs: curated_menu, curated_delivery, curated_location
-- NULL counts of required curated columns.
SELECT 'menu' AS table_name, 'menu_id' AS column_name, COUNT(*) FILTER (WHERE menu_id IS NULL) AS null_count FROM curated_menu
UNION ALL
SELECT 'menu' AS table_name, 'item_name' AS column_name, COUNT(*) FILTER (WHERE item_name IS NULL) AS null_count FROM curated_menu
UNION ALL
SELECT 'menu' AS table_name, 'description' AS column_name, COUNT(*) FILTER (WHERE description IS NULL) AS null_count FROM curated_menu
UNION ALL
SELECT 'menu' AS table_name, 'price' AS column_name, COUNT(*) FILTER (WHERE price IS NULL) AS null_count FROM curated_menu
UNION ALL
SELECT 'delivery' AS table_name, 'delivery_id' AS column_name, COUNT(*) FILTER (WHERE delivery_id IS NULL) AS null_count FROM curated_delivery
UNION ALL
SELECT 'delivery' AS table_name, 'order_id_fk' AS column_name, COUNT(*) FILTER (WHERE order_id_fk IS NULL) AS null_count FROM curated_delivery
UNION ALL
SELECT 'delivery' AS table_name, 'delivery_agent_id_fk' AS column_name, COUNT(*) FILTER (WHERE delivery_agent_id_fk IS NULL) AS null_count FROM curated_delivery
UNION ALL
SELECT 'location' AS table_name, 'location_id' AS column_name, COUNT(*) FILTER (WHERE location_id IS NULL) AS null_count FROM curated_location
UNION ALL
SELECT 'location' AS table_name, 'city' AS column_name, COUNT(*) FILTER (WHERE city IS NULL) AS null_count FROM curated_location
UNION ALL
SELECT 'location' AS table_name, 'state' AS column_name, COUNT(*) FILTER (WHERE state IS NULL) AS null_count FROM curated_location
UNION ALL
SELECT 'location' AS table_name, 'zip_code' AS column_name, COUNT(*) FILTER (WHERE zip_code IS NULL) AS null_count FROM curated_location
UNION ALL
SELECT 'location' AS table_name, 'active_flag' AS column_name, COUNT(*) FILTER (WHERE active_flag IS NULL) AS null_count FROM curated_location
UNION ALL
SELECT 'location' AS table_name, 'created_ts' AS column_name, COUNT(*) FILTER (WHERE created_ts IS NULL) AS null_count FROM curated_location
