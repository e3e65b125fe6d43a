-- needs: versions_location
-- Current locations per union-territory flag.
SELECT is_union_territory, COUNT(*) AS location_count FROM versions_location WHERE is_current GROUP BY is_union_territory
