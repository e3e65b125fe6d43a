-- needs: curated_customer
-- Curated customers with PII and email columns replaced by fixed masks.
SELECT customer_id, name, '** PII **' AS mobile, '** EMAIL **' AS email, login_by_using,
       '** PII **' AS gender, '** PII **' AS dob, anniversary, preferences, created_date, modified_date
FROM curated_customer
