-- include _clean_work_orders
-- include _final_work_orders
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY work_order_id
            ORDER BY synced_at DESC, raw_status DESC NULLS LAST, raw_completed_at DESC NULLS LAST,
                raw_hours DESC NULLS LAST, raw_created_at DESC NULLS LAST
        ) AS rn FROM clean_work_orders
    ) WHERE rn = 1
)
SELECT s.work_order_id, s.status AS stored_status, l.status AS latest_status,
    s.completed_at_utc AS stored_completed_at, l.completed_at_utc AS latest_completed_at
FROM final_work_orders s JOIN latest l ON l.work_order_id = s.work_order_id
WHERE s.status IS DISTINCT FROM l.status OR s.completed_at_utc IS DISTINCT FROM l.completed_at_utc
   OR s.hours_spent IS DISTINCT FROM l.hours_spent
