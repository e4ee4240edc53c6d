owners AS (
    SELECT md5(a.cluster) AS owner_id, n.name AS owner_name, a.owner_email
    FROM (SELECT cluster, max(email) AS owner_email FROM owner_clusters WHERE cluster IS NOT NULL GROUP BY cluster) a
    JOIN (SELECT cluster, name, row_number() OVER (PARTITION BY cluster ORDER BY length(name) DESC NULLS LAST, booking_id, name) AS rn
          FROM owner_clusters WHERE cluster IS NOT NULL) n ON n.cluster = a.cluster AND n.rn = 1
),
active AS (
    SELECT l.sub_id, l.customer_email, l.plan_name, l.mrr_amount, o.owner_id, o.owner_name
    FROM latest_events l
    LEFT JOIN owners o ON lower(l.customer_email) = lower(o.owner_email)
    WHERE l.event_type IS NOT NULL AND lower(l.event_type) NOT IN ('canceled', 'cancelled', 'churn', 'churned')
)
