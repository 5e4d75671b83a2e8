-- The posts that the raw HN items give, per day and type.
WITH counted AS (
    SELECT run_day AS date, post_type, count(*) AS count,
           7 * count(*) + count(author_username) + count(content_text) + count(score) AS filled
    FROM ${silver_hn_posts}
    GROUP BY run_day, post_type
)
SELECT date, post_type, count,
       round_even(1000 * sum(filled) OVER day / sum(count) OVER day, 0) / 100 AS dq_score
FROM counted
WINDOW day AS (PARTITION BY date)
