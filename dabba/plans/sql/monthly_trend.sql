-- needs: revenue_monthly
-- 2024 monthly revenue in calendar order with three-letter month names.
SELECT month, strftime(make_date(year, month, 1), '%b') AS month_label, total_revenue
FROM revenue_monthly WHERE year = 2024 ORDER BY month
