-- Activity log rows logged more than once, NULL equal to NULL, with their number of copies.
SELECT user_id, activity_type, activity_timestamp, product_id, activity_details, CAST(count(*) AS BIGINT) AS copies
FROM activity_log
GROUP BY ALL
HAVING count(*) >= 2
