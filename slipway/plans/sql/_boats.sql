boats AS (
    SELECT md5('boat|' || coalesce(hull_id, '')) AS boat_id, hull_id, boat_name
    FROM (
        SELECT hull_id, boat_name,
            row_number() OVER (PARTITION BY hull_id ORDER BY length(boat_name) DESC NULLS LAST, booking_id, boat_name) AS rn
        FROM clean_bookings
    ) WHERE rn = 1
)
