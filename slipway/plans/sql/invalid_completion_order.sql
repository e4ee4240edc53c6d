-- include _clean_work_orders
SELECT work_order_id, vendor_name, created_at_utc, completed_at_utc FROM clean_work_orders
WHERE status = 'COMPLETED' AND (created_at_utc IS NULL OR completed_at_utc IS NULL OR completed_at_utc < created_at_utc)
