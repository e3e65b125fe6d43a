-- needs: versions_customer_address
-- Address versions per customer.
SELECT customer_id_fk, COUNT(*) AS total_address_versions FROM versions_customer_address  GROUP BY customer_id_fk
