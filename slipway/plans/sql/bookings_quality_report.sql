-- include _clean_bookings
SELECT check_name, failures, failures = 0 AS passed FROM (
    SELECT 'not_null_booking_id' AS check_name, count(*) FILTER (WHERE booking_id IS NULL) AS failures FROM clean_bookings
    UNION ALL SELECT 'not_null_customer_full_name', count(*) FILTER (WHERE customer_full_name IS NULL) FROM clean_bookings
    UNION ALL SELECT 'not_null_hull_id', count(*) FILTER (WHERE hull_id IS NULL) FROM clean_bookings
    UNION ALL SELECT 'not_null_slip_fee', count(*) FILTER (WHERE slip_fee IS NULL) FROM clean_bookings
    UNION ALL SELECT 'unique_booking_id', count(*) FROM (
        SELECT booking_id FROM clean_bookings WHERE booking_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
)
