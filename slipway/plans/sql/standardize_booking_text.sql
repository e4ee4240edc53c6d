-- include _clean_bookings
SELECT booking_id, customer_full_name, boat_name, marina_code FROM clean_bookings
