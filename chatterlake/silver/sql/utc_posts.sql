-- The stored posts, with times as plain UTC timestamps.
SELECT run_day, post_id, author_username, content_text,
       make_timestamp(epoch_us(created_at)) AS created_at, post_type, score
FROM stored_posts
