-- include _latest_events
SELECT CAST(round(sum(mrr_amount), 2) AS DOUBLE) AS active_mrr, CAST(round(sum(mrr_amount) * 12, 2) AS DOUBLE) AS arr,
    count(*) AS active_subscriptions
FROM latest_events
WHERE event_type IS NOT NULL AND lower(event_type) NOT IN ('canceled', 'cancelled', 'churn', 'churned')
