-- needs: batch_delivery_agent
-- Curated delivery_agent after applying every load batch in order (without _sk).
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY delivery_agent_id ORDER BY _copy_data_ts DESC) AS _last,
            row_number() OVER (PARTITION BY delivery_agent_id ORDER BY _copy_data_ts) AS _first
  FROM batch_delivery_agent
)
SELECT l.delivery_agent_id, f.name, l.phone, l.vehicle_type, l.location_id_fk, l.status, l.gender, l.rating, l.created_dt, l.modified_dt, l._stg_file_name, l._copy_data_ts
FROM ranked l JOIN ranked f ON l.delivery_agent_id = f.delivery_agent_id AND f._first = 1
WHERE l._last = 1
