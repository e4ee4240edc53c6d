-- include _clean_bookings
-- include _owner_rows
-- include _latest_events
-- include _active
WITH rev AS (
    SELECT owner_id AS owner_key, CAST(round(sum(mrr_amount), 2) AS DOUBLE) AS active_mrr
    FROM active WHERE owner_id IS NOT NULL GROUP BY owner_id
)
SELECT CAST(row_number() OVER (ORDER BY r.active_mrr DESC, r.owner_key) AS INTEGER) AS rank_no,
    r.owner_key, o.owner_name, r.active_mrr
FROM rev r LEFT JOIN owners o ON o.owner_id = r.owner_key
WHERE r.active_mrr IS NOT NULL
ORDER BY r.active_mrr DESC, r.owner_key LIMIT 100
