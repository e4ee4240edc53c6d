-- include _clean_work_orders
SELECT work_order_id, raw_service_type, service_category FROM clean_work_orders
