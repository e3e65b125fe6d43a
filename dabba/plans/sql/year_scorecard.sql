-- needs: revenue_yearly
-- The 2024 row of the yearly view with a rounded display label.
SELECT year, total_revenue, revenue_growth_pct, avg_revenue_per_order, avg_revenue_per_item,
       '₹' || format('{:,}', CAST(round_even(total_revenue, 0) AS BIGINT)) AS revenue_label
FROM revenue_yearly WHERE year = 2024
