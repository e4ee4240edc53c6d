-- include _clean_work_orders
-- include _final_work_orders
-- include _completed
SELECT work_order_id, vendor_name, created_at_utc, completed_at_utc, minutes / 60.0 AS turnaround_hours FROM completed
