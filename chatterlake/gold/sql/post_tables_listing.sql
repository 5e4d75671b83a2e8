-- The three tables about posts, in one shape.
SELECT 'daily_content_counts' AS table_name, date, post_type AS category,
       0::BIGINT AS rank_position, NULL::VARCHAR AS subject, count AS amount, dq_score
FROM ${gold_daily_content_counts}
UNION ALL
SELECT if(post_type = 'job', 'top_hn_jobs_by_score', 'top_hn_posts_by_score'), date, '',
       rank_position, post_id, score, dq_score
FROM ${best_scored_posts}
WHERE post_type IN ('story', 'job')
