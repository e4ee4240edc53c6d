wo_bounds AS (
    SELECT CAST(CAST(min(synced_at) AS DATE) + 1 AS TIMESTAMP) AS first_run,
        CAST(CAST(max(synced_at) AS DATE) + 1 AS TIMESTAMP) AS last_run
    FROM clean_work_orders
),
wo_runs AS (
    SELECT unnest(generate_series(first_run, last_run, INTERVAL 1 DAY)) AS t, first_run FROM wo_bounds
),
wo_selected AS (
    SELECT w.*, r.t
    FROM clean_work_orders w
    JOIN wo_runs r ON w.synced_at < r.t AND (r.t = r.first_run OR w.created_at_utc >= r.t - INTERVAL 3 DAY)
),
wo_last_run AS (
    SELECT work_order_id, max(t) AS t FROM wo_selected GROUP BY work_order_id
),
final_work_orders AS (
    SELECT work_order_id, vendor_name, raw_service_type, service_category, hours_spent, status, created_at_utc,
        completed_at_utc, t AS _loaded_at, raw_created_at, synced_at
    FROM (
        SELECT s.*, row_number() OVER (
            PARTITION BY s.work_order_id
            ORDER BY s.synced_at DESC, s.raw_status DESC NULLS LAST, s.raw_completed_at DESC NULLS LAST,
                s.raw_hours DESC NULLS LAST, s.raw_created_at DESC NULLS LAST
        ) AS rn
        FROM wo_selected s JOIN wo_last_run l ON l.work_order_id = s.work_order_id AND l.t = s.t
    ) WHERE rn = 1
)
