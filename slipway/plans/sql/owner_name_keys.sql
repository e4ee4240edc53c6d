-- include _clean_bookings
SELECT booking_id,
    lower(regexp_extract(nullif(customer_full_name, ''), '[^\t\n\x0B\f\r\x{85}\p{Z}]+$'))
        || '_' || lower(left(nullif(customer_full_name, ''), 1)) AS name_key
FROM clean_bookings
