-- All rows of the month over its distinct users, rounded half up to six decimals.
WITH m AS (
    SELECT strftime(activity_timestamp, '%Y-%m') AS year_month,
           CAST(count(*) AS BIGINT) AS total_activity_cnt,
           CAST(count(DISTINCT user_id) AS BIGINT) AS mau
    FROM activity_log
    GROUP BY 1
)
SELECT year_month, total_activity_cnt, mau,
       CASE WHEN mau > 0 THEN ((2000000 * total_activity_cnt + mau) // (2 * mau)) / 1000000.0 END
           AS avg_activities_per_user
FROM m
