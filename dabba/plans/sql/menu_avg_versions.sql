-- needs: versions_menu
-- Mean versions per menu item.
SELECT CASE WHEN COUNT(*) = 0 THEN NULL ELSE CAST(CAST((2 * SUM(n) * 100 + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_changes_per_item
FROM (SELECT menu_id, COUNT(*) AS n FROM versions_menu GROUP BY menu_id)
