-- include _clean_bookings
-- include _owner_rows
WITH named AS (
    SELECT cluster, name,
        row_number() OVER (PARTITION BY cluster ORDER BY length(name) DESC NULLS LAST, booking_id, name) AS rn
    FROM owner_clusters WHERE cluster IS NOT NULL
),
attrs AS (
    SELECT cluster, max(email) AS owner_email, max(phone) AS owner_phone, max(hull_id) AS hull_id
    FROM owner_clusters WHERE cluster IS NOT NULL GROUP BY cluster
)
SELECT md5(a.cluster) AS owner_id, n.name AS owner_name, a.owner_email, a.owner_phone, a.hull_id
FROM attrs a JOIN named n ON n.cluster = a.cluster AND n.rn = 1
