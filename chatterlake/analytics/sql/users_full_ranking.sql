-- Every user's position on their platform.
SELECT platform, username, if(platform = 'X', followers_count, karma_score) AS metric,
       row_number() OVER (PARTITION BY platform ORDER BY metric DESC, username) AS rank_position
FROM stored_users
WHERE metric IS NOT NULL
