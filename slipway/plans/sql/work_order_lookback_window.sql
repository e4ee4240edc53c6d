-- include _clean_work_orders
SELECT w.work_order_id, w.vendor_name, w.raw_service_type, w.hours_spent, w.status, w.created_at, w.completed_at,
    timezone('UTC', w.synced_at) AS synced_at
FROM vendor_work_orders w
WHERE CASE WHEN regexp_matches(w.created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$')
           THEN CAST(w.created_at AS TIMESTAMP)
           ELSE timezone('UTC', CAST(w.created_at AS TIMESTAMPTZ)) END >= TIMESTAMP '2026-06-28 00:00:00'
