-- include _clean_bookings
SELECT raw_booking_id AS booking_id, raw_slip_fee, slip_fee FROM clean_bookings
