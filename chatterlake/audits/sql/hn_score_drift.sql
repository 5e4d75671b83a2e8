-- Stored scores that differ from the newest fetched one.
WITH newest AS (
    SELECT id::VARCHAR AS post_id, score AS latest_score, fetched_at
    FROM hn_items
    WHERE score IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY id)
)
SELECT post_id, score AS stored_score, latest_score, latest_score - score AS score_change,
       make_timestamp(epoch_us(fetched_at)) AS fetched_at
FROM ${distinct_posts} JOIN newest USING (post_id)
WHERE score IS DISTINCT FROM latest_score
