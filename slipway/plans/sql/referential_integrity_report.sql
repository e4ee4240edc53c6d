-- include _clean_bookings
-- include _owner_rows
-- include _latest_events
-- include _active
-- include _clean_work_orders
-- include _final_work_orders
SELECT check_name, failures, failures = 0 AS passed FROM (
    SELECT 'active_subscription_without_owner' AS check_name, count(*) AS failures FROM active WHERE owner_id IS NULL
    UNION ALL SELECT 'stay_without_booking', count(DISTINCT booking_id) FROM slip_stays
        WHERE booking_id NOT IN (SELECT booking_id FROM marina_bookings)
    UNION ALL SELECT 'booking_without_stay', count(DISTINCT booking_id) FROM marina_bookings
        WHERE booking_id NOT IN (SELECT booking_id FROM slip_stays)
    UNION ALL SELECT 'service_label_not_in_lookup', count(*) FROM final_work_orders
        WHERE raw_service_type IS NOT NULL AND service_category = 'Unknown'
)
