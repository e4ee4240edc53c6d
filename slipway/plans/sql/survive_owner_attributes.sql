-- include _clean_bookings
-- include _owner_rows
SELECT cluster AS owner_cluster_key, max(email) AS owner_email, max(phone) AS owner_phone, max(hull_id) AS hull_id
FROM owner_clusters GROUP BY cluster
