-- The stored posts, and the rebuilt ones that their run day lacks.
FROM ${utc_posts}
UNION ALL
FROM ${rebuilt_posts} ANTI JOIN stored_posts USING (run_day, post_id)
