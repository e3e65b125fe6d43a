-- needs: batch_location
-- Curated location: a batch updates a key only when a compared column changed.
WITH flagged AS (
  SELECT *, (row_number() OVER w = 1 OR city IS DISTINCT FROM lag(city) OVER w OR state IS DISTINCT FROM lag(state) OVER w OR state_code IS DISTINCT FROM lag(state_code) OVER w OR capital_city_flag IS DISTINCT FROM lag(capital_city_flag) OVER w OR city_tier IS DISTINCT FROM lag(city_tier) OVER w OR zip_code IS DISTINCT FROM lag(zip_code) OVER w OR active_flag IS DISTINCT FROM lag(active_flag) OVER w OR modified_ts IS DISTINCT FROM lag(modified_ts) OVER w) AS _takes,
            row_number() OVER w AS _first
  FROM batch_location
  WINDOW w AS (PARTITION BY location_id ORDER BY _copy_data_ts)
), taken AS (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY _copy_data_ts DESC) AS _last
  FROM flagged WHERE _takes
)
SELECT l.location_id, l.city, l.state, l.state_code, f.is_union_territory, l.capital_city_flag, l.city_tier, l.zip_code, l.active_flag, f.created_ts, l.modified_ts, l._stg_file_name, l._copy_data_ts
FROM taken l JOIN flagged f ON l.location_id = f.location_id AND f._first = 1
WHERE l._last = 1
