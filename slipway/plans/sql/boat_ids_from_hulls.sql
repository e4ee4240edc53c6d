-- include _clean_bookings
SELECT hull_id, md5('boat|' || coalesce(hull_id, '')) AS boat_id
FROM (SELECT DISTINCT hull_id FROM clean_bookings)
