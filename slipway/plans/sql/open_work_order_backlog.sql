-- include _clean_work_orders
-- include _final_work_orders
SELECT vendor_name, service_category, count(*) AS open_jobs, min(created_at_utc) AS oldest_created_at,
    avg(epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(created_at_utc)) / 3600000000.0 AS mean_age_hours
FROM final_work_orders
WHERE status IS DISTINCT FROM 'COMPLETED' AND created_at_utc <= TIMESTAMP '2026-07-01 00:00:00'
GROUP BY 1, 2
