-- Each post once, with the run days of its copies.
SELECT post_id, created_at::DATE AS event_day, author_username, content_text, created_at,
       post_type, score,
       min(run_day) OVER copies AS first_run_day,
       max(run_day) OVER copies AS last_run_day,
       count(*) OVER copies AS n_copies
FROM ${utc_posts}
WINDOW copies AS (PARTITION BY post_id)
QUALIFY run_day = first_run_day
