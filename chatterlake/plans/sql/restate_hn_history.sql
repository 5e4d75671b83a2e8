-- The three tables about posts, once removed posts are gone and the others have their newest score.
WITH newest AS (
    SELECT id::VARCHAR AS post_id,
           arg_max(coalesce(deleted, false) OR coalesce(dead, false), seq) AS is_removed,
           arg_max(score, seq) FILTER (score IS NOT NULL) AS new_score
    FROM hn_items
    GROUP BY id
),
stored_posts AS (
    SELECT original.* REPLACE (coalesce(new_score, score) AS score)
    FROM main.stored_posts AS original LEFT JOIN newest USING (post_id)
    WHERE is_removed IS NOT TRUE
)
FROM ${post_tables_listing}
