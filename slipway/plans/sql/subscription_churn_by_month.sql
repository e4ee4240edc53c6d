WITH ends AS (
    SELECT DISTINCT sub_id, customer_email, plan_name, mrr_amount, event_type, event_timestamp
    FROM subscription_events
    WHERE lower(event_type) IN ('canceled', 'cancelled', 'churn', 'churned') AND event_timestamp IS NOT NULL
)
SELECT CAST(date_trunc('month', timezone('UTC', event_timestamp)) AS DATE) AS month_start,
    count(DISTINCT sub_id) AS ended_subscriptions, CAST(sum(mrr_amount) AS DECIMAL(20, 2)) AS ended_mrr
FROM ends GROUP BY 1
