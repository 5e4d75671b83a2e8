-- Authors without a user on their platform.
SELECT platform, author_username, count(*) AS n_posts, max(created_at) AS last_post_at,
       platform = 'HackerNews' AND author_username IN (SELECT username FROM hn_profiles)
           AS has_profile
FROM ${distinct_posts} p
ANTI JOIN stored_users u ON p.platform = u.platform AND author_username = username
WHERE author_username <> ''
GROUP BY platform, author_username
