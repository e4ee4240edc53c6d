-- include _clean_work_orders
-- include _final_work_orders
SELECT vendor_name, CAST(round(sum(CAST(hours_spent AS DECIMAL(28, 6))), 2) AS DOUBLE) AS total_billable_hours, count(DISTINCT work_order_id) AS total_jobs,
    CASE WHEN count(DISTINCT work_order_id) > 0 THEN sign(CAST(sum(CAST(hours_spent AS DECIMAL(28, 6))) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(CAST(hours_spent AS DECIMAL(28, 6))) * 1000000 AS HUGEINT)) * 200 + 1000000 * count(DISTINCT work_order_id)) // (2000000 * count(DISTINCT work_order_id))) / 100.0 END AS utilization_hours_per_job
FROM final_work_orders GROUP BY vendor_name
