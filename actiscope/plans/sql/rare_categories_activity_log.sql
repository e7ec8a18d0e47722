-- Rows of activity_log whose text value occurs less than 5% as often as its column's average value.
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
