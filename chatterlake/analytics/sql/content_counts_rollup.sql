-- Posts and authors by week, platform and type, with subtotals.
WITH posts AS (
    SELECT strftime(date_trunc('week', date), '%Y-%m-%d') AS week, platform AS site,
           post_type AS kind, if(author_username <> '', [platform, author_username], NULL) AS author
    FROM ${distinct_posts}
)
SELECT CASE grouping(week, site, kind)
           WHEN 0 THEN 'type' WHEN 1 THEN 'platform' WHEN 3 THEN 'week' ELSE 'total' END AS grain,
       coalesce(week, 'all') AS week_start, coalesce(site, 'all') AS platform,
       coalesce(kind, 'all') AS post_type, count(*) AS n_posts, count(DISTINCT author) AS n_authors
FROM posts
GROUP BY ROLLUP (week, site, kind)
HAVING n_posts > 0
