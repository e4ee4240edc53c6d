-- include _clean_work_orders
-- include _final_work_orders
SELECT vendor_name, CAST(date_trunc('month', created_at_utc) AS DATE) AS month_start, count(DISTINCT work_order_id) AS jobs,
    CAST(round(sum(CAST(hours_spent AS DECIMAL(28, 6))), 2) AS DOUBLE) AS billable_hours,
    CASE WHEN count(DISTINCT work_order_id) > 0 THEN sign(CAST(sum(CAST(hours_spent AS DECIMAL(28, 6))) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(CAST(hours_spent AS DECIMAL(28, 6))) * 1000000 AS HUGEINT)) * 200 + 1000000 * count(DISTINCT work_order_id)) // (2000000 * count(DISTINCT work_order_id))) / 100.0 END AS hours_per_job
FROM final_work_orders GROUP BY 1, 2
