-- include _clean_bookings
-- include _owner_rows
-- include _boats
SELECT p.owner_id, p.hull_id, b.boat_id, b.boat_name, p.booking_count
FROM (
    SELECT md5(cluster) AS owner_id, hull_id, count(*) AS booking_count
    FROM owner_clusters WHERE cluster IS NOT NULL AND hull_id IS NOT NULL GROUP BY cluster, hull_id
) p LEFT JOIN boats b ON b.hull_id = p.hull_id
