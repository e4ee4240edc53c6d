SELECT lower(regexp_replace(raw_service_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS label_key, raw_service_type, standard_category
FROM service_category_map
