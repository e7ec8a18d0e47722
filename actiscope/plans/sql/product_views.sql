-- Distinct viewers and summed page views per month and product over view rows.
WITH v AS (
    SELECT strftime(activity_timestamp, '%Y-%m') AS year_month, product_id, user_id,
           CASE WHEN json_valid(activity_details) THEN
               CASE json_type(json_extract(activity_details, '$.pageViews'))
                   WHEN 'UBIGINT' THEN TRY_CAST(json_extract(activity_details, '$.pageViews') AS BIGINT)
                   WHEN 'BIGINT' THEN TRY_CAST(json_extract(activity_details, '$.pageViews') AS BIGINT)
                   WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract(activity_details, '$.pageViews') AS DOUBLE)) AS BIGINT)
                   WHEN 'VARCHAR' THEN
                       CASE WHEN regexp_full_match(json_extract_string(activity_details, '$.pageViews'), '\s*[+-]?[0-9]+\s*')
                            THEN TRY_CAST(trim(json_extract_string(activity_details, '$.pageViews')) AS BIGINT) END
               END
           END AS pv
    FROM activity_log
    WHERE activity_type = 'view_product'
)
SELECT year_month, product_id,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_viewers,
       CAST(sum(pv) AS BIGINT) AS page_views
FROM v
GROUP BY 1, 2
