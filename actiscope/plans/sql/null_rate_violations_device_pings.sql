-- Months and columns of device_pings where more than 5% of the month's rows are NULL.
WITH m AS (
    SELECT strftime(pinged_at, '%Y-%m') AS ym, count(*) AS total,
           count_if(ping_id IS NULL) AS n_ping_id,
           count_if(device_id IS NULL) AS n_device_id,
           count_if(lat IS NULL) AS n_lat,
           count_if(lon IS NULL) AS n_lon,
           count_if(accuracy_m IS NULL) AS n_accuracy_m,
           count_if(altitude_m IS NULL) AS n_altitude_m,
           count_if(battery_pct IS NULL) AS n_battery_pct,
           count_if(reading IS NULL) AS n_reading,
           count_if(os_name IS NULL) AS n_os_name,
           count_if(app_version IS NULL) AS n_app_version,
           count_if(network IS NULL) AS n_network,
           count_if(reported_day IS NULL) AS n_reported_day,
           count_if(received_at IS NULL) AS n_received_at
    FROM device_pings
    GROUP BY 1
),
long AS (
    SELECT ym, total, 'ping_id' AS column_name, n_ping_id AS nulls FROM m
    UNION ALL
    SELECT ym, total, 'device_id' AS column_name, n_device_id AS nulls FROM m
    UNION ALL
    SELECT ym, total, 'lat' AS column_name, n_lat AS nulls FROM m
    UNION ALL
    SELECT ym, total, 'lon' AS column_name, n_lon AS nulls FROM m
    UNION ALL
    SELECT ym, total, 'accuracy_m' AS column_name, n_accuracy_m AS nulls FROM m
    UNION ALL
    SELECT ym, total, 'altitude_m' AS column_name, n_altitude_m AS nulls FROM m
    UNION ALL
    SELECT ym, total, 'battery_pct' AS column_name, n_battery_pct AS nulls FROM m
    UNION ALL
    SELECT ym, total, 'reading' AS column_name, n_reading AS nulls FROM m
    UNION ALL
    SELECT ym, total, 'os_name' AS column_name, n_os_name AS nulls FROM m
    UNION ALL
    SELECT ym, total, 'app_version' AS column_name, n_app_version AS nulls FROM m
    UNION ALL
    SELECT ym, total, 'network' AS column_name, n_network AS nulls FROM m
    UNION ALL
    SELECT ym, total, 'reported_day' AS column_name, n_reported_day AS nulls FROM m
    UNION ALL
    SELECT ym, total, 'received_at' AS column_name, n_received_at AS nulls FROM m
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
