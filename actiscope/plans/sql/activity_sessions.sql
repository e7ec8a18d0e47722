-- Visits: a pause of more than 30 minutes starts a new one.
WITH r AS (
    SELECT DISTINCT * FROM activity_log WHERE user_id IS NOT NULL AND activity_timestamp IS NOT NULL
),
g AS (
    SELECT *, coalesce(activity_timestamp - lag(activity_timestamp) OVER (PARTITION BY user_id ORDER BY activity_timestamp)
                       > INTERVAL 30 MINUTE, true) AS opens
    FROM r
),
s AS (
    SELECT *, count_if(opens) OVER (PARTITION BY user_id ORDER BY activity_timestamp) AS visit FROM g
)
SELECT user_id, min(activity_timestamp) AS session_start, max(activity_timestamp) AS session_end,
       count(*) AS activities,
       count(DISTINCT CASE WHEN activity_type = 'view_product' THEN product_id END) AS products_viewed,
       coalesce(bool_or(activity_type = 'purchase'), false) AS purchased
FROM s
GROUP BY user_id, visit
