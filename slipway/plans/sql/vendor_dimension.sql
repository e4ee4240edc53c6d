-- include _clean_work_orders
-- include _final_work_orders
SELECT md5('vendor|' || vendor_name) AS vendor_id, vendor_name, min(created_at_utc) AS first_job_at,
    max(created_at_utc) AS last_job_at, count(DISTINCT work_order_id) AS jobs
FROM final_work_orders WHERE vendor_name IS NOT NULL GROUP BY vendor_name
