-- needs: batch_customer
-- Curated customer after applying every load batch in order (without _sk).
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _copy_data_ts DESC) AS _last,
            row_number() OVER (PARTITION BY customer_id ORDER BY _copy_data_ts) AS _first
  FROM batch_customer
)
SELECT l.customer_id, l.name, l.mobile, l.email, l.login_by_using, l.gender, l.dob, l.anniversary, l.preferences, l.created_date, l.modified_date, l._stg_file_name, l._copy_data_ts
FROM ranked l JOIN ranked f ON l.customer_id = f.customer_id AND f._first = 1
WHERE l._last = 1
