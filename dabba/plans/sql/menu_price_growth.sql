-- needs: versions_menu
-- Ten menu items with the widest price range.
SELECT menu_id, MIN(price) AS initial_price, MAX(price) AS latest_price, MAX(price) - MIN(price) AS price_growth FROM versions_menu GROUP BY menu_id
ORDER BY price_growth DESC NULLS LAST, menu_id ASC NULLS FIRST LIMIT 10
