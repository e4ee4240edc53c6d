-- include _clean_work_orders
-- include _final_work_orders
SELECT work_order_id, vendor_name, raw_service_type, service_category, hours_spent, status, created_at_utc,
    completed_at_utc, _loaded_at
FROM final_work_orders
