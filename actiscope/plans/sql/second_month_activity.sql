-- Earliest activity in a calendar month (year and month) other than the user's first.
WITH f AS (
    SELECT user_id, min(activity_timestamp) AS fts
    FROM activity_log
    WHERE user_id IS NOT NULL
    GROUP BY 1
)
SELECT a.user_id, min(a.activity_timestamp) AS second_month_activity_ts
FROM activity_log a
JOIN f ON a.user_id = f.user_id
WHERE date_trunc('month', a.activity_timestamp) <> date_trunc('month', f.fts)
GROUP BY 1
