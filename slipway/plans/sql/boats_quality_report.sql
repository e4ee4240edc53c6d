-- include _clean_bookings
-- include _boats
SELECT check_name, failures, failures = 0 AS passed FROM (
    SELECT 'not_null_boat_id' AS check_name, count(*) FILTER (WHERE boat_id IS NULL) AS failures FROM boats
    UNION ALL SELECT 'not_null_hull_id', count(*) FILTER (WHERE hull_id IS NULL) FROM boats
    UNION ALL SELECT 'unique_boat_id', count(*) FROM (SELECT boat_id FROM boats WHERE boat_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'unique_hull_id', count(*) FROM (SELECT hull_id FROM boats WHERE hull_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
)
