-- include _clean_work_orders
-- include _final_work_orders
SELECT work_order_id, md5('vendor|' || vendor_name) AS vendor_id, service_category, hours_spent,
    coalesce(status = 'COMPLETED' AND completed_at_utc IS NOT NULL, false) AS is_completed,
    CASE WHEN status = 'COMPLETED' AND completed_at_utc IS NOT NULL
         THEN date_sub('minute', created_at_utc, completed_at_utc) / 60.0 END AS turnaround_hours,
    CAST(created_at_utc AS DATE) AS created_date
FROM final_work_orders
