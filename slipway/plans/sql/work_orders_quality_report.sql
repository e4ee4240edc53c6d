-- include _clean_work_orders
SELECT check_name, failures, failures = 0 AS passed FROM (
    SELECT 'not_null_work_order_id' AS check_name, count(*) FILTER (WHERE work_order_id IS NULL) AS failures FROM clean_work_orders
    UNION ALL SELECT 'not_null_vendor_name', count(*) FILTER (WHERE vendor_name IS NULL) FROM clean_work_orders
    UNION ALL SELECT 'not_null_hours_spent', count(*) FILTER (WHERE hours_spent IS NULL) FROM clean_work_orders
    UNION ALL SELECT 'not_null_created_at_utc', count(*) FILTER (WHERE created_at_utc IS NULL) FROM clean_work_orders
    UNION ALL SELECT 'not_null_service_category', count(*) FILTER (WHERE service_category IS NULL) FROM clean_work_orders
    UNION ALL SELECT 'unique_work_order_id', count(*) FROM (
        SELECT work_order_id FROM clean_work_orders WHERE work_order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'accepted_values_status', count(DISTINCT status) FROM clean_work_orders
        WHERE status IS NOT NULL AND status NOT IN ('COMPLETED', 'IN PROGRESS')
    UNION ALL SELECT 'completed_has_completion_time', count(*) FILTER (
        WHERE status = 'COMPLETED' AND completed_at_utc IS NULL) FROM clean_work_orders
    UNION ALL SELECT 'completed_valid_timestamps', count(*) FILTER (
        WHERE status = 'COMPLETED' AND (created_at_utc IS NULL OR completed_at_utc IS NULL OR completed_at_utc < created_at_utc))
        FROM clean_work_orders
)
