-- needs: versions_menu
-- Current menu items per availability.
SELECT availability, COUNT(*) AS item_count FROM versions_menu WHERE is_current GROUP BY availability
