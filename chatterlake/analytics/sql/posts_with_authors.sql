-- Every stored post beside its author.
WITH posts AS (
    SELECT *, if(post_type IN ('tweet', 'retweet'), 'X', 'HackerNews') AS platform FROM ${utc_posts}
)
SELECT run_day, post_id, p.platform, post_type, author_username, score,
       user_id, karma_score, followers_count, is_verified,
       p.created_at::DATE - u.created_at::DATE AS account_age_days
FROM posts p LEFT JOIN ${utc_users} u ON p.platform = u.platform AND author_username = username
