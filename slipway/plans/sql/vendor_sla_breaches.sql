-- include _clean_work_orders
-- include _final_work_orders
-- include _completed
SELECT vendor_name, CAST(date_trunc('month', completed_at_utc) AS DATE) AS month_start, count(*) AS completed_jobs,
    count(*) FILTER (WHERE minutes / 60.0 > target_hours::DOUBLE) AS breached_jobs
FROM completed JOIN service_targets ON standard_category = service_category
WHERE minutes IS NOT NULL AND target_hours IS NOT NULL
GROUP BY ALL
