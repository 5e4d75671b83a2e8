-- The posts of loaded run days on which the table and the raw rows disagree.
WITH stored AS (
    FROM ${utc_posts}
    WHERE run_day IN (SELECT run_day FROM hn_items UNION SELECT run_day FROM x_rows)
),
compared AS (
    SELECT run_day, post_id,
           CASE WHEN s.post_type IS NULL THEN 'only_raw'
                WHEN r.post_type IS NULL THEN 'only_stored'
                ELSE 'different' END AS status,
           concat_ws(',',
               if(s.author_username IS DISTINCT FROM r.author_username, 'author_username', NULL),
               if(s.content_text IS DISTINCT FROM r.content_text, 'content_text', NULL),
               if(s.created_at IS DISTINCT FROM r.created_at, 'created_at', NULL),
               if(s.post_type IS DISTINCT FROM r.post_type, 'post_type', NULL),
               if(s.score IS DISTINCT FROM r.score, 'score', NULL)) AS differences
    FROM stored s FULL JOIN ${rebuilt_posts} r USING (run_day, post_id)
)
SELECT run_day, post_id, status, if(status = 'different', differences, NULL) AS differing_columns
FROM compared
WHERE differences <> ''
