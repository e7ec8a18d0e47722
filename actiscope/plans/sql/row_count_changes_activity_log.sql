-- Months of activity_log whose row count moved more than 50% from the previous month present.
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
