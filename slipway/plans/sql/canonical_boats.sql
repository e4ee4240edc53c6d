-- include _clean_bookings
-- include _boats
SELECT boat_id, hull_id, boat_name FROM boats
