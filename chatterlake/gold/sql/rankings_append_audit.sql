-- Copies per position, once 2024-01-15 has been appended again from the merged posts.
WITH history AS (
    SELECT date, rank_position, post_id, score FROM ${gold_top_hn_posts_by_score}
    UNION ALL
    SELECT created_at::DATE, row_number() OVER (ORDER BY score DESC, post_id, run_day) AS place,
           post_id, score
    FROM ${silver_merge_posts}
    WHERE post_type = 'story' AND score IS NOT NULL AND created_at::DATE = DATE '2024-01-15'
    QUALIFY place <= 10
)
SELECT date, rank_position, count(*) AS n_copies, count(DISTINCT post_id) AS n_post_ids,
       min(score) AS min_score, max(score) AS max_score
FROM history
GROUP BY date, rank_position
