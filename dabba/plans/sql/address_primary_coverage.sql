-- needs: versions_customer_address
-- Percentage of customers with a current primary address.
SELECT CASE WHEN total = 0 THEN NULL ELSE CAST(CAST((2 * covered * 10000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS primary_address_coverage_pct
FROM (SELECT COUNT(DISTINCT CASE WHEN is_current AND primary_flag IN ('Y', 'Yes') THEN customer_id_fk END) AS covered,
             COUNT(DISTINCT customer_id_fk) AS total FROM versions_customer_address)
