-- The ten highest and the ten lowest HN users.
WITH candidates AS (FROM stored_users WHERE platform = 'HackerNews' AND karma_score IS NOT NULL),
ranked AS (
    SELECT *, 'highest' AS rank_type,
           row_number() OVER (ORDER BY karma_score DESC, username) AS rank_position
    FROM candidates
    UNION ALL
    SELECT *, 'lowest', row_number() OVER (ORDER BY karma_score, username) FROM candidates
)
SELECT DATE '2024-01-15' AS date, rank_type, rank_position, username, karma_score,
       100::DOUBLE AS dq_score
FROM ranked
WHERE rank_position <= 10
