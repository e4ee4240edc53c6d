-- include _clean_work_orders
SELECT status, count(*) AS row_count FROM clean_work_orders
WHERE status IS NOT NULL AND status NOT IN ('COMPLETED', 'IN PROGRESS') GROUP BY status
