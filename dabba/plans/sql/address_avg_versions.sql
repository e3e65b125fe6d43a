-- needs: versions_customer_address
-- Mean address versions per customer.
SELECT CASE WHEN COUNT(*) = 0 THEN NULL ELSE CAST(CAST((2 * SUM(n) * 100 + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_address_changes_per_customer
FROM (SELECT customer_id_fk, COUNT(*) AS n FROM versions_customer_address GROUP BY customer_id_fk)
