-- include _clean_bookings
-- include _owner_rows
SELECT booking_id, 'phone' AS match_type, min(booking_id) OVER (PARTITION BY phone) AS group_key
FROM owner_rows WHERE phone IS NOT NULL
UNION ALL
SELECT booking_id, 'email' AS match_type, min(booking_id) OVER (PARTITION BY lower(email)) AS group_key
FROM owner_rows WHERE email IS NOT NULL
