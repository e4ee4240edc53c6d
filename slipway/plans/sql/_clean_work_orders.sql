category_lookup AS (
    SELECT lower(regexp_replace(raw_service_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS label_key, standard_category
    FROM service_category_map
),
clean_work_orders AS (
    SELECT
        w.work_order_id,
        w.vendor_name,
        w.raw_service_type,
        coalesce(m.standard_category, 'Unknown') AS service_category,
        CASE WHEN regexp_matches(h, '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(h AS DOUBLE) END AS hours_spent,
        upper(w.status) AS status,
        CASE WHEN regexp_matches(cr, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_CAST(cr AS TIMESTAMP)
             WHEN regexp_matches(cr, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$')
             THEN timezone('UTC', TRY_CAST(cr AS TIMESTAMPTZ)) END AS created_at_utc,
        CASE WHEN regexp_matches(co, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_CAST(co AS TIMESTAMP)
             WHEN regexp_matches(co, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$')
             THEN timezone('UTC', TRY_CAST(co AS TIMESTAMPTZ)) END AS completed_at_utc,
        w.hours_spent AS raw_hours,
        w.status AS raw_status,
        w.completed_at AS raw_completed_at,
        w.created_at AS raw_created_at,
        timezone('UTC', w.synced_at) AS synced_at
    FROM (
        SELECT *,
            regexp_replace(hours_spent, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS h,
            regexp_replace(created_at, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS cr,
            regexp_replace(completed_at, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS co
        FROM vendor_work_orders
    ) w
    LEFT JOIN category_lookup m ON lower(regexp_replace(w.raw_service_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = m.label_key
)
