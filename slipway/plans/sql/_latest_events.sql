latest_events AS (
    SELECT sub_id, customer_email, plan_name, mrr_amount, event_type, event_timestamp, synced_at FROM (
        SELECT *, row_number() OVER (
            PARTITION BY sub_id
            ORDER BY event_timestamp DESC NULLS LAST, event_type ASC NULLS LAST, mrr_amount ASC NULLS LAST,
                customer_email ASC NULLS LAST, plan_name ASC NULLS LAST, synced_at ASC
        ) AS rn
        FROM (SELECT sub_id, customer_email, plan_name, mrr_amount, event_type,
                  timezone('UTC', event_timestamp) AS event_timestamp, timezone('UTC', synced_at) AS synced_at
              FROM subscription_events)
    ) WHERE rn = 1
)
