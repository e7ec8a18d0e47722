-- All anomaly findings of the activity log by activity_timestamp: its columns are all text.
SELECT date_info, column_name, value, check_type FROM (
WITH long AS (
    SELECT CAST(activity_timestamp AS VARCHAR) AS date_info, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value FROM activity_log
    UNION ALL
    SELECT CAST(activity_timestamp AS VARCHAR) AS date_info, 'activity_type' AS column_name, CAST(activity_type AS VARCHAR) AS value FROM activity_log
    UNION ALL
    SELECT CAST(activity_timestamp AS VARCHAR) AS date_info, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value FROM activity_log
    UNION ALL
    SELECT CAST(activity_timestamp AS VARCHAR) AS date_info, 'activity_details' AS column_name, CAST(activity_details AS VARCHAR) AS value FROM activity_log
),
freq AS (
    SELECT column_name, value, count(*) AS cnt FROM long GROUP BY 1, 2
),
per_col AS (
    SELECT column_name, sum(cnt) AS total, count(*) AS groups FROM freq GROUP BY 1
)
SELECT l.date_info, l.column_name, l.value, 'CATEGORY FREQUENCY < 5%' AS check_type
FROM long l
JOIN freq f ON l.column_name = f.column_name AND l.value = f.value
JOIN per_col p ON l.column_name = p.column_name
WHERE f.cnt * p.groups * 20 < p.total
)
UNION ALL
SELECT date_info, column_name, value, check_type FROM (
WITH m AS (
    SELECT strftime(activity_timestamp, '%Y-%m') AS ym, count(*) AS total,
           count_if(user_id IS NULL) AS n_user_id,
           count_if(activity_type IS NULL) AS n_activity_type,
           count_if(product_id IS NULL) AS n_product_id,
           count_if(activity_details IS NULL) AS n_activity_details
    FROM activity_log
    GROUP BY 1
),
long AS (
    SELECT ym, total, 'user_id' AS column_name, n_user_id AS nulls FROM m
    UNION ALL
    SELECT ym, total, 'activity_type' AS column_name, n_activity_type AS nulls FROM m
    UNION ALL
    SELECT ym, total, 'product_id' AS column_name, n_product_id AS nulls FROM m
    UNION ALL
    SELECT ym, total, 'activity_details' AS column_name, n_activity_details AS nulls FROM m
),
h AS (
    SELECT ym, column_name, (20000 * nulls + total) // (2 * total) AS hundredths
    FROM long
    WHERE 100 * nulls > 5 * total
)
SELECT ym AS date_info, column_name,
       CAST(hundredths // 100 AS VARCHAR) || '.' || lpad(CAST(hundredths % 100 AS VARCHAR), 2, '0') AS value,
       'NULL ROWS > 5% OF TOTAL ROWS BY YEAR-MONTH' AS check_type
FROM h
)
UNION ALL
SELECT date_info, column_name, value, check_type FROM (
WITH c AS (
    SELECT strftime(activity_timestamp, '%Y-%m') AS ym, count(*) AS n
    FROM activity_log
    WHERE activity_timestamp IS NOT NULL
    GROUP BY 1
),
p AS (
    SELECT ym, n, lag(n) OVER (ORDER BY ym) AS prev FROM c
),
h AS (
    SELECT ym, n - prev AS diff, (20000 * abs(n - prev) + prev) // (2 * prev) AS hundredths
    FROM p
    WHERE prev > 0 AND 2 * abs(n - prev) > prev
)
SELECT ym AS date_info, 'ROW COUNT CHANGE TO PREVIOUS MONTH IS HIGH' AS column_name,
       CASE WHEN diff < 0 THEN '-' ELSE '' END
           || CAST(hundredths // 100 AS VARCHAR) || '.' || lpad(CAST(hundredths % 100 AS VARCHAR), 2, '0') || '%' AS value,
       'ROW COUNT > 50% CHANGE FROM PREVIOUS YEAR-MONTH' AS check_type
FROM h
)
