WITH declared(table_name, column_name, expected_type) AS (
    VALUES
        ('marina_bookings', 'booking_id', 'bigint'), ('marina_bookings', 'customer_full_name', 'string'),
        ('marina_bookings', 'raw_contact', 'string'), ('marina_bookings', 'boat_name', 'string'),
        ('marina_bookings', 'hull_id', 'string'), ('marina_bookings', 'slip_fee', 'string'),
        ('marina_bookings', 'marina_code', 'string'), ('marina_bookings', 'synced_at', 'timestamp'),
        ('vendor_work_orders', 'work_order_id', 'string'), ('vendor_work_orders', 'vendor_name', 'string'),
        ('vendor_work_orders', 'raw_service_type', 'string'), ('vendor_work_orders', 'hours_spent', 'string'),
        ('vendor_work_orders', 'status', 'string'), ('vendor_work_orders', 'created_at', 'string'),
        ('vendor_work_orders', 'completed_at', 'string'), ('vendor_work_orders', 'synced_at', 'timestamp'),
        ('subscription_events', 'sub_id', 'string'), ('subscription_events', 'customer_email', 'string'),
        ('subscription_events', 'plan_name', 'string'), ('subscription_events', 'mrr_amount', 'decimal(18,2)'),
        ('subscription_events', 'event_type', 'string'), ('subscription_events', 'event_timestamp', 'timestamp'),
        ('subscription_events', 'synced_at', 'timestamp'),
        ('service_category_map', 'raw_service_type', 'string'), ('service_category_map', 'standard_category', 'string')
),
described AS (
    SELECT 'marina_bookings' AS table_name, column_name, column_type FROM (DESCRIBE marina_bookings)
    UNION ALL SELECT 'vendor_work_orders', column_name, column_type FROM (DESCRIBE vendor_work_orders)
    UNION ALL SELECT 'subscription_events', column_name, column_type FROM (DESCRIBE subscription_events)
    UNION ALL SELECT 'service_category_map', column_name, column_type FROM (DESCRIBE service_category_map)
),
found AS (
    SELECT table_name, column_name,
        CASE column_type
            WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
            WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
            WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(replace(column_type, ' ', '')) END AS found_type
    FROM described
)
SELECT coalesce(d.table_name, f.table_name) AS table_name, coalesce(d.column_name, f.column_name) AS column_name,
    d.expected_type, f.found_type,
    CASE WHEN f.found_type IS NULL THEN 'missing' WHEN d.expected_type IS NULL THEN 'extra'
         WHEN d.expected_type = f.found_type THEN 'ok' ELSE 'type_mismatch' END AS status
FROM declared d FULL JOIN found f ON d.table_name = f.table_name AND lower(d.column_name) = lower(f.column_name)
