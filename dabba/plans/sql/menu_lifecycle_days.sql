-- needs: versions_menu
-- Mean days a closed menu version stayed active.
SELECT menu_id, CAST(CASE WHEN SUM(d) >= 0 THEN CAST((2 * SUM(d) * 100 + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.01
  ELSE -CAST((2 * -SUM(d) * 100 + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(14,2)) AS avg_days_active
FROM (SELECT menu_id, date_diff('day', CAST(eff_start_date AS DATE), CAST(eff_end_date AS DATE)) AS d FROM versions_menu WHERE eff_end_date IS NOT NULL)
GROUP BY menu_id
