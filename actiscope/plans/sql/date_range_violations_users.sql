-- Date and timestamp cells of users before 2000 or after 2024-07-01.
SELECT CAST(signup_ts AS VARCHAR) AS date_info, 'birth_date' AS column_name, CAST(birth_date AS VARCHAR) AS value,
       'DATE RANGE ISSUE' AS check_type
FROM users
WHERE birth_date < DATE '2000-01-01' OR birth_date > DATE '2024-07-01'
UNION ALL
SELECT CAST(signup_ts AS VARCHAR) AS date_info, 'updated_at' AS column_name, CAST(updated_at AS VARCHAR) AS value,
       'DATE RANGE ISSUE' AS check_type
FROM users
WHERE updated_at < TIMESTAMP '2000-01-01 00:00:00' OR updated_at > TIMESTAMP '2024-07-01 00:00:00'
