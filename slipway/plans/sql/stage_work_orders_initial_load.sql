-- include _clean_work_orders
SELECT work_order_id, vendor_name, raw_service_type, service_category, hours_spent, status, created_at_utc,
    completed_at_utc, TIMESTAMP '2026-07-01 00:00:00' AS _loaded_at
FROM clean_work_orders
