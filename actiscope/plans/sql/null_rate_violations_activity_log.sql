-- Months and columns of activity_log where more than 5% of the month's rows are NULL.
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
