-- include _clean_bookings
SELECT booking_id, customer_full_name, customer_email, customer_phone, boat_name, hull_id, slip_fee, marina_code
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY raw_booking_id
        ORDER BY synced_at, raw_contact ASC NULLS LAST, raw_slip_fee ASC NULLS LAST, customer_full_name, boat_name, hull_id, marina_code
    ) AS rn FROM clean_bookings
) WHERE rn = 1
