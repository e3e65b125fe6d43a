-- needs: versions_customer_address
-- Distinct cities and states among current addresses.
SELECT COUNT(DISTINCT city) AS unique_cities, COUNT(DISTINCT state) AS unique_states FROM versions_customer_address WHERE is_current
