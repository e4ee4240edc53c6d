WITH seen AS (
    SELECT sub_id, lower(plan_name) AS plan_name, timezone('UTC', event_timestamp) AS moment,
        lower(event_type) IN ('canceled', 'cancelled', 'churn', 'churned') AS ending
    FROM subscription_events WHERE timezone('UTC', event_timestamp) < TIMESTAMP '2026-07-01'
),
spans AS (SELECT sub_id, min(moment) AS start, min(moment) FILTER (WHERE ending) AS stop FROM seen GROUP BY sub_id),
lives AS (
    SELECT s.sub_id, min(e.plan_name) AS plan_name, any_value(s.stop) IS NOT NULL AS finished,
        date_sub('day', any_value(s.start), coalesce(any_value(s.stop), TIMESTAMP '2026-07-01')) AS days
    FROM spans s JOIN seen e ON e.sub_id = s.sub_id AND e.moment = s.start GROUP BY s.sub_id
),
ends AS (SELECT plan_name, days, count(*) AS ended FROM lives WHERE finished GROUP BY plan_name, days),
risks AS (
    SELECT e.plan_name, e.days, count(*) AS at_risk, any_value(e.ended) AS ended
    FROM ends e JOIN lives l ON l.plan_name IS NOT DISTINCT FROM e.plan_name AND l.days >= e.days GROUP BY e.plan_name, e.days
)
SELECT plan_name, days, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY plan_name ORDER BY days) AS survival
FROM risks
