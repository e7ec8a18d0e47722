-- Rows of device_pings whose text value occurs less than 5% as often as its column's average value.
WITH long AS (
    SELECT CAST(pinged_at AS VARCHAR) AS date_info, 'os_name' AS column_name, CAST(os_name AS VARCHAR) AS value FROM device_pings
    UNION ALL
    SELECT CAST(pinged_at AS VARCHAR) AS date_info, 'app_version' AS column_name, CAST(app_version AS VARCHAR) AS value FROM device_pings
    UNION ALL
    SELECT CAST(pinged_at AS VARCHAR) AS date_info, 'network' AS column_name, CAST(network AS VARCHAR) AS value FROM device_pings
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
