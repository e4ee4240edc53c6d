-- include _clean_work_orders
-- include _final_work_orders
WITH firsts AS (
    SELECT work_order_id, created_at_utc, synced_at FROM (
        SELECT *, row_number() OVER (PARTITION BY work_order_id ORDER BY synced_at, created_at_utc) AS rn FROM clean_work_orders
    ) WHERE rn = 1
)
SELECT f.work_order_id, f.created_at_utc, f.synced_at AS first_synced_at,
    (epoch_us(f.synced_at) - epoch_us(f.created_at_utc)) / 3600000000.0 AS delay_hours
FROM firsts f, wo_bounds b
WHERE f.synced_at >= b.first_run
  AND NOT EXISTS (
      SELECT 1 FROM wo_runs r WHERE r.t > f.synced_at AND f.created_at_utc >= r.t - INTERVAL 3 DAY
  )
