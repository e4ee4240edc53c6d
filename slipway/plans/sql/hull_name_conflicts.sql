-- include _clean_bookings
SELECT hull_id,
    count(DISTINCT lower(regexp_replace(boat_name, '[\t\n\x0B\f\r\x{85}\p{Z}]', '', 'g'))) AS name_count,
    count(*) AS booking_count
FROM clean_bookings WHERE hull_id IS NOT NULL AND hull_id <> ''
GROUP BY hull_id HAVING count(DISTINCT lower(regexp_replace(boat_name, '[\t\n\x0B\f\r\x{85}\p{Z}]', '', 'g'))) >= 2
