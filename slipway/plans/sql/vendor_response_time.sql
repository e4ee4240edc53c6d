-- include _clean_work_orders
-- include _final_work_orders
-- include _completed
SELECT vendor_name,
    sign(sum(minutes)) * ((abs(sum(minutes)) * 200 + 60 * count(*)) // (120 * count(*))) / 100.0 AS avg_response_hours,
    count(work_order_id) AS completed_job_count
FROM completed GROUP BY vendor_name
