-- include _clean_bookings
SELECT raw_booking_id AS booking_id, customer_email, customer_phone FROM clean_bookings
