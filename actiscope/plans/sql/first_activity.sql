-- Each user's earliest activity time; NULL users form one row.
SELECT user_id, min(activity_timestamp) AS first_activity_ts
FROM activity_log
GROUP BY 1
