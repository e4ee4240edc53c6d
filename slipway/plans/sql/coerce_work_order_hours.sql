-- include _clean_work_orders
SELECT work_order_id, raw_hours, hours_spent FROM clean_work_orders
