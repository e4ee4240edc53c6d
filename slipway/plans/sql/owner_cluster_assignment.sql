-- include _clean_bookings
-- include _owner_rows
SELECT booking_id, matched, cluster AS owner_cluster_key, md5(cluster) AS owner_id FROM owner_clusters
