-- One post per X content hash and run day.
SELECT run_day, post_id, user_name AS author_username, nullif(text, '') AS content_text,
       created_at, post_type, NULL::BIGINT AS score
FROM ${parsed_x_rows}
WHERE created_at IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY run_day, post_id)
