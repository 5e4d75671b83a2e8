-- HN posts per day and type, scored on ten cells each.
WITH counted AS (
    SELECT created_at::DATE AS date, post_type, count(*) AS count,
           7 * count(*) + count(author_username) + count(content_text) + count(score) AS filled
    FROM ${utc_posts}
    WHERE post_type IN ('story', 'ask', 'comment', 'job', 'poll')
    GROUP BY ALL
)
SELECT date, post_type, count,
       round_even(1000 * sum(filled) OVER day / sum(count) OVER day, 0) / 100 AS dq_score
FROM counted
WINDOW day AS (PARTITION BY date)
