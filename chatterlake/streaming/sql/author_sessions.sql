-- Each author's runs of posts at most half an hour apart.
WITH gaps AS (
    SELECT by_user, time, time - lag(time) OVER (PARTITION BY by_user ORDER BY time) AS gap
    FROM ${kept_hn_items}
    WHERE by_user <> ''
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY by_user ORDER BY time) AS session
    FROM gaps
)
SELECT by_user AS author_username, make_timestamp(min(time) * 1000000) AS session_start,
       make_timestamp(max(time) * 1000000) AS session_end, count(*) AS n_posts
FROM numbered
GROUP BY by_user, session
