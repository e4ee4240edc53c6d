-- include _clean_bookings
-- include _owner_rows
WITH RECURSIVE links AS (
    SELECT DISTINCT booking_id AS node, k AS key FROM (
        SELECT booking_id, 'p:' || phone AS k FROM owner_rows WHERE phone IS NOT NULL
        UNION ALL SELECT booking_id, 'e:' || lower(email) FROM owner_rows WHERE email IS NOT NULL
        UNION ALL SELECT booking_id, 'h:' || hull_id || '|' || name_key FROM owner_rows
            WHERE hull_id IS NOT NULL AND hull_id <> '' AND name_key IS NOT NULL
    )
),
pairs AS (
    SELECT DISTINCT a.node AS a, b.node AS b FROM links a JOIN links b ON a.key = b.key
),
reach(a, b) AS (
    SELECT DISTINCT booking_id, booking_id FROM owner_rows
    UNION
    SELECT r.a, p.b FROM reach r JOIN pairs p ON p.a = r.b
)
SELECT a AS booking_id, min(b) AS component_id, count(DISTINCT b) AS component_size FROM reach GROUP BY a
