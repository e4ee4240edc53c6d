-- include _clean_work_orders
-- include _final_work_orders
-- include _completed
SELECT vendor_name, count(*) AS jobs, quantile_cont(minutes / 60.0, 0.5) AS p50_hours,
    quantile_cont(minutes / 60.0, 0.9) AS p90_hours
FROM completed GROUP BY vendor_name
