final_bookings AS (
    SELECT b.booking_id, b.customer_full_name, b.customer_email, b.customer_phone, b.boat_name, b.hull_id, b.slip_fee,
        b.marina_code, CAST(CAST(b.synced_at AS DATE) + 1 AS TIMESTAMP) AS _loaded_at
    FROM clean_bookings b
    JOIN (SELECT raw_booking_id, min(CAST(synced_at AS DATE)) AS d FROM clean_bookings GROUP BY raw_booking_id) f
        ON f.raw_booking_id = b.raw_booking_id AND f.d = CAST(b.synced_at AS DATE)
)
