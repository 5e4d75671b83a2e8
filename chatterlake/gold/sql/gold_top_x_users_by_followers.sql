-- The ten most followed X users.
SELECT DATE '2024-01-15' AS date,
       row_number() OVER (ORDER BY followers_count DESC, username) AS rank_position,
       username, followers_count, 100::DOUBLE AS dq_score
FROM stored_users
WHERE platform = 'X' AND followers_count IS NOT NULL
QUALIFY rank_position <= 10
