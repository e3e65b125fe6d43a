-- needs: versions_menu
-- Menu versions per current flag.
SELECT is_current, COUNT(*) AS item_count FROM versions_menu  GROUP BY is_current
