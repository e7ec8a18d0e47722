-- All anomaly findings of the user extract by signup_ts, as of 2024-07-01.
SELECT date_info, column_name, value, check_type FROM (
WITH long AS (
    SELECT CAST(signup_ts AS VARCHAR) AS date_info, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value FROM users
    UNION ALL
    SELECT CAST(signup_ts AS VARCHAR) AS date_info, 'country' AS column_name, CAST(country AS VARCHAR) AS value FROM users
    UNION ALL
    SELECT CAST(signup_ts AS VARCHAR) AS date_info, 'platform' AS column_name, CAST(platform AS VARCHAR) AS value FROM users
    UNION ALL
    SELECT CAST(signup_ts AS VARCHAR) AS date_info, 'email' AS column_name, CAST(email AS VARCHAR) AS value FROM users
    UNION ALL
    SELECT CAST(signup_ts AS VARCHAR) AS date_info, 'referral_code' AS column_name, CAST(referral_code AS VARCHAR) AS value FROM users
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
SELECT CAST(signup_ts AS VARCHAR) AS date_info, 'birth_date' AS column_name, CAST(birth_date AS VARCHAR) AS value,
       'DATE RANGE ISSUE' AS check_type
FROM users
WHERE birth_date < DATE '2000-01-01' OR birth_date > DATE '2024-07-01'
UNION ALL
SELECT CAST(signup_ts AS VARCHAR) AS date_info, 'updated_at' AS column_name, CAST(updated_at AS VARCHAR) AS value,
       'DATE RANGE ISSUE' AS check_type
FROM users
WHERE updated_at < TIMESTAMP '2000-01-01 00:00:00' OR updated_at > TIMESTAMP '2024-07-01 00:00:00'
)
UNION ALL
SELECT date_info, column_name, value, check_type FROM (
WITH m AS (
    SELECT strftime(signup_ts, '%Y-%m') AS ym, count(*) AS total,
           count_if(user_id IS NULL) AS n_user_id,
           count_if(country IS NULL) AS n_country,
           count_if(platform IS NULL) AS n_platform,
           count_if(birth_date IS NULL) AS n_birth_date,
           count_if(email IS NULL) AS n_email,
           count_if(referral_code IS NULL) AS n_referral_code,
           count_if(updated_at IS NULL) AS n_updated_at
    FROM users
    GROUP BY 1
),
long AS (
    SELECT ym, total, 'user_id' AS column_name, n_user_id AS nulls FROM m
    UNION ALL
    SELECT ym, total, 'country' AS column_name, n_country AS nulls FROM m
    UNION ALL
    SELECT ym, total, 'platform' AS column_name, n_platform AS nulls FROM m
    UNION ALL
    SELECT ym, total, 'birth_date' AS column_name, n_birth_date AS nulls FROM m
    UNION ALL
    SELECT ym, total, 'email' AS column_name, n_email AS nulls FROM m
    UNION ALL
    SELECT ym, total, 'referral_code' AS column_name, n_referral_code AS nulls FROM m
    UNION ALL
    SELECT ym, total, 'updated_at' AS column_name, n_updated_at AS nulls FROM m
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
    SELECT strftime(signup_ts, '%Y-%m') AS ym, count(*) AS n
    FROM users
    WHERE signup_ts IS NOT NULL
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
