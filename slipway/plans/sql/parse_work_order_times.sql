-- include _clean_work_orders
SELECT work_order_id, created_at_utc, completed_at_utc FROM clean_work_orders
