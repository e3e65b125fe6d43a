-- needs: delivered_measures, versions_restaurant
-- Delivered lines with the name of their current restaurant version.
SELECT d.*, r.name AS restaurant_name
FROM delivered_measures d JOIN versions_restaurant r ON r.restaurant_id = d.restaurant_id AND r.is_current
