-- include _clean_work_orders
SELECT work_order_id, vendor_name, status, created_at_utc FROM clean_work_orders
WHERE status = 'COMPLETED' AND completed_at_utc IS NULL
