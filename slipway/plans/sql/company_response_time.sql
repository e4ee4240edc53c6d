-- include _clean_work_orders
-- include _final_work_orders
-- include _completed
SELECT CASE WHEN count(*) > 0 THEN
    sign(sum(minutes)) * ((abs(sum(minutes)) * 200 + 60 * count(*)) // (120 * count(*))) / 100.0 END AS avg_response_hours
FROM completed
