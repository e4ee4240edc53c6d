months AS (
    SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 MONTH)) AS DATE) AS month_start
),
month_latest AS (
    SELECT sub_id, month_start, event_type, mrr_amount FROM (
        SELECT e.sub_id, m.month_start, e.event_type, e.mrr_amount,
            row_number() OVER (
                PARTITION BY e.sub_id, m.month_start
                ORDER BY e.event_timestamp DESC, e.event_type ASC NULLS LAST, e.mrr_amount ASC NULLS LAST,
                    e.customer_email ASC NULLS LAST, e.plan_name ASC NULLS LAST
            ) AS rn
        FROM (SELECT *, timezone('UTC', event_timestamp) AS ts FROM subscription_events WHERE event_timestamp IS NOT NULL) e
        JOIN months m ON e.ts < CAST(m.month_start AS TIMESTAMP)
    ) WHERE rn = 1
),
month_states AS (
    SELECT sub_id, month_start,
        event_type IS NOT NULL AND lower(event_type) NOT IN ('canceled', 'cancelled', 'churn', 'churned') AS active,
        mrr_amount
    FROM month_latest
)
