-- One clean post per HN id and run day.
SELECT run_day, id::VARCHAR AS post_id, by_user AS author_username, content_text,
       make_timestamp(time * 1000000) AS created_at, post_type, score
FROM ${kept_hn_items} JOIN ${hn_conform_columns} USING (seq)
