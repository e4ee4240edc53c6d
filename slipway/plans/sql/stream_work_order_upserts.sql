-- include _clean_work_orders
SELECT work_order_id, vendor_name, raw_service_type, service_category, hours_spent, status, created_at_utc, completed_at_utc
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY work_order_id
        ORDER BY synced_at DESC, raw_status DESC NULLS LAST, raw_completed_at DESC NULLS LAST,
            raw_hours DESC NULLS LAST, raw_created_at DESC NULLS LAST
    ) AS rn FROM clean_work_orders
) WHERE rn = 1
