SELECT booking_id, hull_id AS raw_hull_id, upper(regexp_replace(hull_id, '[^a-zA-Z0-9]', '', 'g')) AS hull_id
FROM marina_bookings
