-- From a user's first view of a product to the cart and to purchase.
WITH r AS (
    SELECT DISTINCT * FROM activity_log
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND activity_timestamp IS NOT NULL
),
v AS (
    SELECT user_id, product_id, min(activity_timestamp) AS viewed
    FROM r WHERE activity_type = 'view_product' GROUP BY ALL
),
d AS (
    SELECT v.user_id, v.product_id, v.viewed, r.activity_type,
           CASE WHEN json_valid(activity_details)
                 AND json_type(json_extract(activity_details, '$.quantity')) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                THEN CAST(trunc(TRY_CAST(json_extract_string(activity_details, '$.quantity') AS DECIMAL(38, 10))) AS BIGINT) END AS n,
           CASE WHEN json_valid(activity_details)
                 AND json_type(json_extract(activity_details, '$.price')) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                THEN TRY_CAST(json_extract_string(activity_details, '$.price') AS DECIMAL(18, 2)) END AS price
    FROM v JOIN r ON r.user_id = v.user_id AND r.product_id = v.product_id AND r.activity_timestamp >= v.viewed
)
SELECT strftime(viewed, '%Y-%m') AS year_month, product_id,
       count(DISTINCT user_id) AS viewers,
       count(DISTINCT CASE WHEN activity_type = 'add_to_cart' THEN user_id END) AS carted,
       count(DISTINCT CASE WHEN activity_type = 'purchase' THEN user_id END) AS buyers,
       CAST(coalesce(sum(CASE WHEN activity_type = 'purchase' THEN n END), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(CASE WHEN activity_type = 'purchase' THEN CAST(price AS DECIMAL(28, 2)) * n END), 0) AS DECIMAL(28, 2)) AS revenue
FROM d
GROUP BY 1, 2
