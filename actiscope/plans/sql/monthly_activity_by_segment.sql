-- Active, new and returning users by the country and platform that they had at the time.
WITH l AS (
    SELECT user_id, activity_timestamp AS ts, year(activity_timestamp) * 12 + month(activity_timestamp) AS m
    FROM activity_log WHERE user_id IS NOT NULL AND activity_timestamp IS NOT NULL
),
f AS (SELECT user_id, min(ts) AS fts, min(m) AS fm FROM l GROUP BY 1),
n AS (SELECT user_id, fts, user_id IN (SELECT l.user_id FROM l JOIN f g USING (user_id) WHERE l.m = g.fm + 1) AS back FROM f),
v AS (SELECT DISTINCT user_id, updated_at, upper(trim(country)) AS country, lower(trim(platform)) AS platform FROM users),
e AS (SELECT user_id, min(updated_at) AS updated_at FROM v GROUP BY 1),
t AS (
    SELECT l.*, coalesce(v.updated_at, e.updated_at) AS updated_at
    FROM l ASOF LEFT JOIN v ON l.user_id = v.user_id AND l.ts >= v.updated_at
    LEFT JOIN e ON l.user_id = e.user_id
),
p AS (
    SELECT t.user_id, t.ts, v.country, v.platform, n.back, t.ts = n.fts AS new
    FROM t JOIN n ON t.user_id = n.user_id LEFT JOIN v ON v.user_id = t.user_id AND v.updated_at = t.updated_at
)
SELECT strftime(ts, '%Y-%m') AS year_month, country, platform, count(DISTINCT user_id) AS mau, count(*) AS activities,
       count(DISTINCT CASE WHEN new THEN user_id END) AS new_users,
       count(DISTINCT CASE WHEN new AND back THEN user_id END) AS retained
FROM p
GROUP BY ALL
