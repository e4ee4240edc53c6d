-- include _clean_bookings
-- include _owner_rows
-- include _latest_events
-- include _active
-- include _clean_work_orders
-- include _final_work_orders
-- include _completed
WITH company AS (
    SELECT round(sum(mrr_amount), 2) AS mrr, round(sum(mrr_amount) * 12, 2) AS arr FROM active
),
per_owner AS (
    SELECT coalesce(owner_id, 'UNMATCHED') AS k, round(sum(mrr_amount), 2) AS mrr, round(sum(mrr_amount) * 12, 2) AS arr
    FROM active GROUP BY 1
),
util AS (
    SELECT vendor_name AS k, CAST(round(sum(CAST(hours_spent AS DECIMAL(28, 6))), 2) AS DOUBLE) AS hours, count(DISTINCT work_order_id) AS jobs,
        CASE WHEN count(DISTINCT work_order_id) > 0 THEN sign(CAST(sum(CAST(hours_spent AS DECIMAL(28, 6))) * 1000000 AS HUGEINT)) * ((abs(CAST(sum(CAST(hours_spent AS DECIMAL(28, 6))) * 1000000 AS HUGEINT)) * 200 + 1000000 * count(DISTINCT work_order_id)) // (2000000 * count(DISTINCT work_order_id))) / 100.0 END AS per_job
    FROM final_work_orders GROUP BY vendor_name
),
resp AS (
    SELECT vendor_name AS k,
        sign(sum(minutes)) * ((abs(sum(minutes)) * 200 + 60 * count(*)) // (120 * count(*))) / 100.0 AS avg_h,
        count(work_order_id) AS n
    FROM completed GROUP BY vendor_name
),
company_resp AS (
    SELECT CASE WHEN count(*) > 0 THEN
        sign(sum(minutes)) * ((abs(sum(minutes)) * 200 + 60 * count(*)) // (120 * count(*))) / 100.0 END AS avg_h
    FROM completed
),
metrics AS (
    SELECT 'REVENUE' AS g, 'COMPANY' AS d, 'ALL' AS v, 'ACTIVE_MRR' AS m, CAST(mrr AS DOUBLE) AS x, 'USD' AS u FROM company
    UNION ALL SELECT 'REVENUE', 'COMPANY', 'ALL', 'ARR', CAST(arr AS DOUBLE), 'USD' FROM company
    UNION ALL SELECT 'REVENUE', 'OWNER', k, 'ACTIVE_MRR', CAST(mrr AS DOUBLE), 'USD' FROM per_owner
    UNION ALL SELECT 'REVENUE', 'OWNER', k, 'ARR', CAST(arr AS DOUBLE), 'USD' FROM per_owner
    UNION ALL SELECT 'VENDOR_UTILIZATION', 'VENDOR', k, 'TOTAL_BILLABLE_HOURS', hours, 'HOURS' FROM util
    UNION ALL SELECT 'VENDOR_UTILIZATION', 'VENDOR', k, 'TOTAL_JOBS', CAST(jobs AS DOUBLE), 'COUNT' FROM util
    UNION ALL SELECT 'VENDOR_UTILIZATION', 'VENDOR', k, 'UTILIZATION_HOURS_PER_JOB', per_job, 'HOURS_PER_JOB' FROM util
    UNION ALL SELECT 'VENDOR_RESPONSE_TIME', 'VENDOR', k, 'AVG_RESPONSE_TIME_HOURS', avg_h, 'HOURS' FROM resp
    UNION ALL SELECT 'VENDOR_RESPONSE_TIME', 'VENDOR', k, 'COMPLETED_JOB_COUNT', CAST(n AS DOUBLE), 'COUNT' FROM resp
    UNION ALL SELECT 'VENDOR_RESPONSE_TIME', 'COMPANY', 'ALL', 'AVG_RESPONSE_TIME_HOURS', avg_h, 'HOURS' FROM company_resp
)
SELECT md5(g || '|' || d || '|' || coalesce(v, '') || '|' || m) AS metric_id, g AS metric_group, d AS dimension_type,
    v AS dimension_value, m AS metric_name, x AS metric_value, u AS unit, TIMESTAMP '2026-07-01 00:00:00' AS calculated_at
FROM metrics
