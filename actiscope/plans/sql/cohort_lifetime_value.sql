-- Each month's new users through all later months: activity, purchases and revenue.
WITH r AS (
    SELECT DISTINCT *, year(activity_timestamp) * 12 + month(activity_timestamp) AS m
    FROM activity_log WHERE user_id IS NOT NULL AND activity_timestamp IS NOT NULL
),
f AS (SELECT user_id, min(activity_timestamp) AS fts, min(m) AS fm FROM r GROUP BY 1),
p AS (
    SELECT user_id, m, activity_type,
           CASE WHEN activity_type = 'purchase' AND json_valid(activity_details)
                 AND json_type(json_extract(activity_details, '$.quantity')) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                 AND json_type(json_extract(activity_details, '$.price')) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                THEN CAST(TRY_CAST(json_extract_string(activity_details, '$.price') AS DECIMAL(18, 2)) AS DECIMAL(28, 2))
                     * CAST(trunc(TRY_CAST(json_extract_string(activity_details, '$.quantity') AS DECIMAL(38, 10))) AS BIGINT) END AS paid
    FROM r
),
v AS (
    SELECT strftime(fts, '%Y-%m') AS cohort_month, m - fm AS months_since, user_id, activity_type, paid
    FROM p JOIN f USING (user_id)
),
g AS (
    SELECT (cohort_month), CAST(months_since AS BIGINT) AS months_since, count(DISTINCT user_id) AS active_users,
           count(DISTINCT CASE WHEN activity_type = 'purchase' THEN user_id END) AS buyers,
           CAST(coalesce(sum(paid), 0) AS DECIMAL(28, 2)) AS revenue
    FROM v GROUP BY 1, 2
)
SELECT *, CAST(sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) AS DECIMAL(28, 2)) AS revenue_to_date
FROM g
