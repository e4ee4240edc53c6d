completed AS (
    SELECT *, date_sub('minute', created_at_utc, completed_at_utc) AS minutes
    FROM final_work_orders WHERE status = 'COMPLETED' AND completed_at_utc IS NOT NULL
)
