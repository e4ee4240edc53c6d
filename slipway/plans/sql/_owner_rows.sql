owner_rows AS (
    SELECT
        booking_id,
        customer_full_name AS name,
        nullif(regexp_replace(customer_email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS email,
        nullif(regexp_replace(customer_phone, '[^0-9]', '', 'g'), '') AS phone,
        hull_id,
        CASE WHEN nullif(customer_full_name, '') IS NOT NULL THEN
            lower(regexp_extract(customer_full_name, '[^\t\n\x0B\f\r\x{85}\p{Z}]+$')) || '_' || lower(left(customer_full_name, 1))
        END AS name_key
    FROM clean_bookings
),
owner_labels AS (
    SELECT *,
        CASE WHEN phone IS NOT NULL THEN min(booking_id) OVER (PARTITION BY phone)
             WHEN email IS NOT NULL THEN min(booking_id) OVER (PARTITION BY lower(email))
             ELSE booking_id END AS label
    FROM owner_rows
),
owner_clusters AS (
    SELECT *,
        count(*) OVER (PARTITION BY label) > 1 AS matched,
        CASE WHEN count(*) OVER (PARTITION BY label) > 1 THEN label ELSE hull_id || '|' || name_key END AS cluster
    FROM owner_labels
)
