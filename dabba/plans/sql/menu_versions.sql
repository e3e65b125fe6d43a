-- needs: versions_menu
-- Versions per menu item.
SELECT menu_id, COUNT(*) AS total_versions FROM versions_menu  GROUP BY menu_id
