-- needs: versions_customer_address
-- Share of current addresses per type.
SELECT address_type, n AS address_count, CAST(CAST((2 * n * 10000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS percentage
FROM (SELECT address_type, COUNT(*) AS n, SUM(COUNT(*)) OVER () AS total FROM versions_customer_address WHERE is_current GROUP BY address_type)
