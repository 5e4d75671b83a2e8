-- Posts and scores per partition, after the run days with raw posts are rebuilt.
WITH rebuilt AS ${rebuilt_posts},
posts AS (FROM rebuilt UNION ALL FROM ${utc_posts} ANTI JOIN rebuilt USING (run_day))
SELECT strftime(run_day, '%Y') AS run_year, strftime(run_day, '%m') AS run_month,
       strftime(run_day, '%d') AS run_dom, post_type,
       count(*) AS n_posts, sum(score)::BIGINT AS score_sum
FROM posts
GROUP BY run_day, post_type
