-- The monthly report; retention is the retained fraction with '%' appended.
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
),
m AS (
    SELECT strftime(activity_timestamp, '%Y-%m') AS year_month,
           CAST(count(*) AS BIGINT) AS total_activity_cnt,
           CAST(count(DISTINCT user_id) AS BIGINT) AS mau
    FROM activity_log
    GROUP BY 1
),
t AS (
WITH top AS (
WITH pv AS (
WITH v AS (
    SELECT strftime(activity_timestamp, '%Y-%m') AS year_month, product_id, user_id,
           CASE WHEN json_valid(activity_details) THEN
               CASE json_type(json_extract(activity_details, '$.pageViews'))
                   WHEN 'UBIGINT' THEN TRY_CAST(json_extract(activity_details, '$.pageViews') AS BIGINT)
                   WHEN 'BIGINT' THEN TRY_CAST(json_extract(activity_details, '$.pageViews') AS BIGINT)
                   WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract(activity_details, '$.pageViews') AS DOUBLE)) AS BIGINT)
                   WHEN 'VARCHAR' THEN
                       CASE WHEN regexp_full_match(json_extract_string(activity_details, '$.pageViews'), '\s*[+-]?[0-9]+\s*')
                            THEN TRY_CAST(trim(json_extract_string(activity_details, '$.pageViews')) AS BIGINT) END
               END
           END AS pv
    FROM activity_log
    WHERE activity_type = 'view_product'
)
SELECT year_month, product_id,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_viewers,
       CAST(sum(pv) AS BIGINT) AS page_views
FROM v
GROUP BY 1, 2

),
r AS (
    SELECT *, CAST(rank() OVER (PARTITION BY year_month ORDER BY unique_viewers DESC) AS BIGINT) AS rnk
    FROM pv
)
SELECT year_month, product_id, unique_viewers, page_views, rnk
FROM r
WHERE rnk <= 3

)
SELECT year_month,
       string_agg(product_id || ':' || CAST(page_views AS VARCHAR), ', ' ORDER BY rnk, product_id) AS top_products
FROM top
GROUP BY 1

),
h AS (
    SELECT year_month, (200 * retained + cohort_size) // (2 * cohort_size) AS hundredths
    FROM c
)
SELECT m.year_month, m.mau,
       CASE WHEN h.hundredths IS NULL THEN '0.00%'
            ELSE CAST(h.hundredths // 100 AS VARCHAR) || '.' || lpad(CAST(h.hundredths % 100 AS VARCHAR), 2, '0') || '%'
       END AS retention_rate,
       CASE WHEN m.mau > 0 THEN ((2000000 * m.total_activity_cnt + m.mau) // (2 * m.mau)) / 1000000.0 END
           AS avg_activities_per_user,
       t.top_products
FROM m
LEFT JOIN h ON m.year_month = h.year_month
LEFT JOIN t ON m.year_month = t.year_month
ORDER BY m.year_month DESC NULLS FIRST
