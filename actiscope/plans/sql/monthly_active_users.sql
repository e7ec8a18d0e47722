-- Distinct non-NULL users per calendar month of the activity log.
SELECT CAST(date_trunc('month', activity_timestamp) AS DATE) AS month_start,
       strftime(activity_timestamp, '%Y-%m') AS year_month,
       CAST(count(DISTINCT user_id) AS BIGINT) AS mau
FROM activity_log
GROUP BY 1, 2
