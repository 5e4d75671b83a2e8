-- Each author's volume, active days and scores.
WITH posts AS (
    SELECT *, date - dense_rank() OVER (PARTITION BY platform, author_username ORDER BY date)::INT
                  AS streak
    FROM ${distinct_posts}
    WHERE author_username <> ''
),
streaks AS (
    SELECT *, count(DISTINCT date) OVER (PARTITION BY platform, author_username, streak) AS length
    FROM posts
)
SELECT platform, author_username, count(*) AS n_posts,
       min(created_at) AS first_post_at, max(created_at) AS last_post_at,
       count(DISTINCT date) AS active_days, max(length) AS longest_streak,
       sum(score)::BIGINT AS score_sum, max(score) AS best_score
FROM streaks
GROUP BY platform, author_username
