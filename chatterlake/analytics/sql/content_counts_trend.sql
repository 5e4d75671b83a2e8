-- Daily HN counts with no day left out, and their trend.
WITH counts AS ${gold_daily_content_counts},
days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM counts
),
grid AS (SELECT date, unnest(['story', 'ask', 'comment', 'job', 'poll']) AS post_type FROM days)
SELECT date, post_type, coalesce(count, 0) AS n_posts,
       n_posts - lag(n_posts) OVER series AS day_change,
       avg(n_posts) OVER (series ROWS 6 PRECEDING) AS mean_7d,
       (sum(n_posts) OVER series)::BIGINT AS running_total
FROM grid LEFT JOIN counts USING (date, post_type)
WINDOW series AS (PARTITION BY post_type ORDER BY date)
