-- include _clean_work_orders
-- include _final_work_orders
SELECT f.vendor_name, f.service_category, count(DISTINCT f.work_order_id) AS jobs,
    count(DISTINCT f.work_order_id) / any_value(v.n) AS share
FROM final_work_orders f
JOIN (SELECT vendor_name, count(DISTINCT work_order_id) AS n FROM final_work_orders GROUP BY vendor_name) v
    ON v.vendor_name IS NOT DISTINCT FROM f.vendor_name
GROUP BY f.vendor_name, f.service_category
