-- Share of each month's new users active again in the very next calendar month.
WITH f AS (
    SELECT user_id, min(activity_timestamp) AS fts
    FROM activity_log
    GROUP BY 1
),
s AS (
    SELECT a.user_id, min(a.activity_timestamp) AS sts
    FROM activity_log a
    JOIN f ON a.user_id = f.user_id
    WHERE date_trunc('month', a.activity_timestamp) <> date_trunc('month', f.fts)
    GROUP BY 1
),
c AS (
    SELECT strftime(f.fts, '%Y-%m') AS year_month,
           CAST(count(*) AS BIGINT) AS cohort_size,
           CAST(count_if(coalesce(f.user_id IS NOT NULL
                         AND (year(s.sts) * 12 + month(s.sts)) - (year(f.fts) * 12 + month(f.fts)) = 1, false)) AS BIGINT)
               AS retained
    FROM f
    LEFT JOIN s ON f.user_id = s.user_id
    GROUP BY 1
)
SELECT year_month, cohort_size, retained,
       ((2000000 * retained + cohort_size) // (2 * cohort_size)) / 1000000.0 AS retention_rate
FROM c
