-- include _clean_bookings
-- include _owner_rows
-- include _latest_events
-- include _active
SELECT check_name, failures, failures = 0 AS passed FROM (
    SELECT 'not_null_owner_id' AS check_name, count(*) FILTER (WHERE owner_id IS NULL) AS failures FROM owners
    UNION ALL SELECT 'not_null_owner_name', count(*) FILTER (WHERE owner_name IS NULL) FROM owners
    UNION ALL SELECT 'unique_owner_id', count(*) FROM (SELECT owner_id FROM owners WHERE owner_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
)
