-- include _clean_bookings
-- include _clean_work_orders
SELECT 'bookings' AS table_name, booking_id AS key_value, count(*) AS occurrences FROM clean_bookings
WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1
UNION ALL
SELECT 'work_orders', work_order_id, count(*) FROM clean_work_orders
WHERE work_order_id IS NOT NULL GROUP BY work_order_id HAVING count(*) > 1
