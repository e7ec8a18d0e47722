-- Date and timestamp cells of device_pings before 2000 or after 2024-07-01.
SELECT CAST(pinged_at AS VARCHAR) AS date_info, 'reported_day' AS column_name, CAST(reported_day AS VARCHAR) AS value,
       'DATE RANGE ISSUE' AS check_type
FROM device_pings
WHERE reported_day < DATE '2000-01-01' OR reported_day > DATE '2024-07-01'
UNION ALL
SELECT CAST(pinged_at AS VARCHAR) AS date_info, 'received_at' AS column_name, CAST(received_at AS VARCHAR) AS value,
       'DATE RANGE ISSUE' AS check_type
FROM device_pings
WHERE received_at < TIMESTAMP '2000-01-01 00:00:00' OR received_at > TIMESTAMP '2024-07-01 00:00:00'
