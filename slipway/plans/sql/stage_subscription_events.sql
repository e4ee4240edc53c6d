SELECT sub_id,
    nullif(lower(regexp_replace(customer_email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')), '') AS customer_email,
    plan_name, mrr_amount,
    lower(regexp_replace(event_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS event_type,
    timezone('UTC', event_timestamp) AS event_timestamp,
    lower(regexp_replace(event_type, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('canceled', 'cancelled', 'churn', 'churned') AS is_end,
    timezone('UTC', min(synced_at)) AS synced_at
FROM subscription_events
GROUP BY sub_id, customer_email, plan_name, mrr_amount, event_type, event_timestamp
