-- needs: versions_restaurant
-- Current restaurants with the phone masked.
SELECT restaurant_id, name, '** PHONE **' AS restaurant_phone, pricing_for_two
FROM versions_restaurant WHERE is_current
