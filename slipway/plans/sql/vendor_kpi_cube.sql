-- include _clean_work_orders
-- include _final_work_orders
WITH facts AS (
    SELECT *, CAST(date_trunc('month', created_at_utc) AS DATE) AS month_start, CAST(hours_spent AS DECIMAL(28, 6)) AS hours,
        CASE WHEN status = 'COMPLETED' AND completed_at_utc IS NOT NULL THEN date_sub('minute', created_at_utc, completed_at_utc) END AS minutes
    FROM final_work_orders
)
SELECT vendor_name, service_category, month_start, grouping(vendor_name) = 1 AS all_vendors, grouping(service_category) = 1 AS all_categories,
    grouping(month_start) = 1 AS all_months, count(*) AS total_jobs, CAST(round(sum(hours), 2) AS DOUBLE) AS total_billable_hours,
    sign(CAST(sum(hours) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(hours) * 1000000 AS HUGEINT)) * 200 + 1000000 * count(*)) // (2000000 * count(*))) / 100.0 AS utilization_hours_per_job,
    count(minutes) AS completed_job_count,
    sign(sum(minutes)) * ((abs(sum(minutes)) * 200 + 60 * count(minutes)) // (120 * count(minutes))) / 100.0 AS avg_response_hours
FROM facts GROUP BY CUBE (vendor_name, service_category, month_start)
