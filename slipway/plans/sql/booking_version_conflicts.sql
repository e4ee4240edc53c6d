WITH v AS (
    SELECT booking_id, min(synced_at) AS first_s, max(synced_at) AS last_s,
        CAST(round(CAST(replace(replace(slip_fee, '$', ''), ',', '') AS DECIMAL(38, 9)), 2) AS DECIMAL(32, 2)) AS fee,
        regexp_replace(raw_contact, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS contact
    FROM marina_bookings
    GROUP BY booking_id, customer_full_name, raw_contact, boat_name, hull_id, slip_fee, marina_code
)
SELECT booking_id, count(*) AS versions, timezone('UTC', min(first_s)) AS first_synced_at,
    timezone('UTC', max(last_s)) AS last_synced_at,
    count(DISTINCT coalesce(CAST(fee AS VARCHAR), '<null>')) > 1 AS fee_changed,
    count(DISTINCT coalesce(contact, '<null>')) > 1 AS contact_changed
FROM v GROUP BY booking_id HAVING count(*) >= 2
