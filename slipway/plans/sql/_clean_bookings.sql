clean_bookings AS (
    SELECT
        booking_id AS raw_booking_id,
        CAST(booking_id AS VARCHAR) AS booking_id,
        regexp_replace(customer_full_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS customer_full_name,
        CASE WHEN regexp_matches(c, '^[^@\s]+@[^@\s]+\.[^@\s]+$') THEN lower(c) END AS customer_email,
        CASE WHEN NOT regexp_matches(c, '^[^@\s]+@[^@\s]+\.[^@\s]+$')
             THEN regexp_replace(raw_contact, '[^0-9]', '', 'g') END AS customer_phone,
        regexp_replace(boat_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS boat_name,
        upper(regexp_replace(hull_id, '[^a-zA-Z0-9]', '', 'g')) AS hull_id,
        CAST(round(CAST(replace(replace(slip_fee, '$', ''), ',', '') AS DECIMAL(38, 9)), 2) AS DECIMAL(32, 2)) AS slip_fee,
        upper(regexp_replace(marina_code, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS marina_code,
        raw_contact,
        slip_fee AS raw_slip_fee,
        timezone('UTC', synced_at) AS synced_at
    FROM (SELECT *, regexp_replace(raw_contact, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS c FROM marina_bookings)
)
