-- The ten best-scored posts of each day and type, scored on four cells each.
WITH best AS (
    SELECT post_type, created_at::DATE AS date,
           row_number() OVER (PARTITION BY post_type, date ORDER BY score DESC, post_id, run_day)
               AS rank_position,
           post_id, content_text, score
    FROM ${utc_posts}
    WHERE score IS NOT NULL
    QUALIFY rank_position <= 10
)
SELECT *,
       round_even(7500 + 2500 * count(content_text) OVER day / count(*) OVER day, 0) / 100
           AS dq_score
FROM best
WINDOW day AS (PARTITION BY post_type, date)
