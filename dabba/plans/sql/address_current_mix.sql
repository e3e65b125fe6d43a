-- needs: versions_customer_address
-- Address versions per current flag.
SELECT is_current, COUNT(*) AS address_count FROM versions_customer_address  GROUP BY is_current
