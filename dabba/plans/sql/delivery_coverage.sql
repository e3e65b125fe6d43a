-- needs: curated_customer_address, curated_restaurant
-- Every address against every active restaurant.
WITH texts AS (
  SELECT address_id, customer_id_fk AS customer_id,
         regexp_extract(coordinates, '^ *([+-]?(?:\d+\.?\d*|\.\d+)) *, *([+-]?(?:\d+\.?\d*|\.\d+)) *$', ['lat', 'lon']) AS part
  FROM curated_customer_address
), places AS (
  SELECT address_id, customer_id, TRY_CAST(part.lat AS DOUBLE) AS lat, TRY_CAST(part.lon AS DOUBLE) AS lon FROM texts
), sites AS (
  SELECT restaurant_id, CAST(latitude AS DOUBLE) AS site_lat, CAST(longitude AS DOUBLE) AS site_lon FROM curated_restaurant
  WHERE LOWER(TRIM(active_flag)) = 'yes' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), pairs AS (
  SELECT address_id, restaurant_id, 2 * 6371 * ASIN(LEAST(1, SQRT(POW(SIN(RADIANS(site_lat - lat) / 2), 2)
           + COS(RADIANS(lat)) * COS(RADIANS(site_lat)) * POW(SIN(RADIANS(site_lon - lon) / 2), 2)))) AS km
  FROM places, sites WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), found AS (
  SELECT address_id, COUNT(*) FILTER (km <= 5) AS in_range, MIN((km, restaurant_id)) AS nearest FROM pairs GROUP BY 1
)
SELECT address_id, customer_id,
       CASE WHEN lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 THEN COALESCE(in_range, 0) END AS restaurants_in_range,
       nearest[2] AS nearest_restaurant_id, nearest[1] AS nearest_km
FROM places LEFT JOIN found USING (address_id)
