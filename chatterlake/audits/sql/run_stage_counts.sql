-- Rows per source and run day at each stage.
WITH raw AS (
    SELECT 'hackernews' AS source, run_day, count(*) AS raw_rows, count(valid.seq) AS valid_rows
    FROM hn_items LEFT JOIN ${valid_hn_items} valid USING (run_day, seq)
    GROUP BY run_day
    UNION ALL
    SELECT 'twitter', run_day, count(*), count(created_at) FROM ${parsed_x_rows} GROUP BY run_day
),
staged AS (
    SELECT if(r.post_type IN ('tweet', 'retweet'), 'twitter', 'hackernews') AS source, run_day,
           count(*) AS staged_posts, count(*) - count(s.post_type) AS added_posts,
           count(DISTINCT nullif(r.author_username, '')) AS n_authors
    FROM ${rebuilt_posts} r LEFT JOIN stored_posts s USING (run_day, post_id)
    GROUP BY ALL
)
SELECT source, run_day, raw_rows, valid_rows, coalesce(staged_posts, 0) AS staged_posts,
       coalesce(added_posts, 0) AS added_posts, coalesce(n_authors, 0) AS n_authors
FROM raw LEFT JOIN staged USING (source, run_day)
