-- include _clean_bookings
-- include _owner_rows
-- include _latest_events
-- include _active
SELECT CAST(round(sum(mrr_amount), 2) AS DOUBLE) AS active_mrr, CAST(round(sum(mrr_amount) * 12, 2) AS DOUBLE) AS arr
FROM active
