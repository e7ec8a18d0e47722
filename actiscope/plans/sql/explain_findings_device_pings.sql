-- How much each system, app version and network adds to the monthly findings of device_pings.
WITH cells AS (
    SELECT strftime(pinged_at, '%Y-%m') AS ym, d.dimension, d.dimension_value, c.column_name, c.missing
    FROM device_pings,
         LATERAL (SELECT unnest([{dimension: 'os_name', dimension_value: os_name},
                                 {dimension: 'app_version', dimension_value: app_version},
                                 {dimension: 'network', dimension_value: network}], recursive := true)) AS d,
         LATERAL (SELECT unnest([{column_name: 'ping_id', missing: ping_id IS NULL},
                                 {column_name: 'device_id', missing: device_id IS NULL},
                                 {column_name: 'lat', missing: lat IS NULL},
                                 {column_name: 'lon', missing: lon IS NULL},
                                 {column_name: 'accuracy_m', missing: accuracy_m IS NULL},
                                 {column_name: 'altitude_m', missing: altitude_m IS NULL},
                                 {column_name: 'battery_pct', missing: battery_pct IS NULL},
                                 {column_name: 'reading', missing: reading IS NULL},
                                 {column_name: 'os_name', missing: os_name IS NULL},
                                 {column_name: 'app_version', missing: app_version IS NULL},
                                 {column_name: 'network', missing: network IS NULL},
                                 {column_name: 'reported_day', missing: reported_day IS NULL},
                                 {column_name: 'received_at', missing: received_at IS NULL}], recursive := true)) AS c
),
gaps AS (
    SELECT ym AS date_info, column_name, 'NULL ROWS > 5% OF TOTAL ROWS BY YEAR-MONTH' AS check_type,
           dimension, dimension_value, count(*) AS month_rows, count_if(missing) AS affected
    FROM cells
    GROUP BY ym, column_name, dimension, dimension_value
    QUALIFY 100 * sum(count_if(missing)) OVER (PARTITION BY ym, column_name, dimension)
          > 5 * sum(count(*)) OVER (PARTITION BY ym, column_name, dimension)
),
months AS (
    SELECT ym, n, lag(ym) OVER (ORDER BY ym) AS before, lag(n) OVER (ORDER BY ym) AS prev
    FROM (SELECT strftime(pinged_at, '%Y-%m') AS ym, count(*) AS n FROM device_pings WHERE pinged_at IS NOT NULL GROUP BY 1)
),
changes AS (
    SELECT m.ym AS date_info, 'ROW COUNT CHANGE TO PREVIOUS MONTH IS HIGH' AS column_name,
           'ROW COUNT > 50% CHANGE FROM PREVIOUS YEAR-MONTH' AS check_type, c.dimension, c.dimension_value,
           count_if(c.ym = m.ym) AS month_rows, count_if(c.ym = m.ym) - count_if(c.ym = m.before) AS affected
    FROM months m JOIN cells c ON c.ym IN (m.ym, m.before) AND c.column_name = 'ping_id'
    WHERE 2 * abs(m.n - m.prev) > m.prev
    GROUP BY ALL
)
SELECT *, affected / sum(affected) OVER (PARTITION BY date_info, column_name, check_type, dimension) AS share
FROM (SELECT * FROM gaps UNION ALL SELECT * FROM changes)
