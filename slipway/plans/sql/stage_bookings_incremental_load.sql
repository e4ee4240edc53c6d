-- include _clean_bookings
-- include _final_bookings
SELECT * FROM final_bookings
