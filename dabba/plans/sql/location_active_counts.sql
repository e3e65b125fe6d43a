-- needs: versions_location
-- Current locations per active flag.
SELECT active_flag, COUNT(*) AS location_count FROM versions_location WHERE is_current GROUP BY active_flag
