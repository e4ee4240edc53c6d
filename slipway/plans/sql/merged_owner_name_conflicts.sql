-- include _clean_bookings
-- include _owner_rows
SELECT md5(cluster) AS owner_id, count(DISTINCT name_key) AS name_key_count, count(*) AS booking_count
FROM owner_clusters WHERE cluster IS NOT NULL
GROUP BY cluster HAVING count(DISTINCT name_key) >= 2
