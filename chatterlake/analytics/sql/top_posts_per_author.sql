-- Each HN author's ten best-scored posts.
SELECT author_username,
       row_number() OVER (PARTITION BY author_username ORDER BY score DESC, post_id)
           AS rank_position,
       post_id, post_type, score
FROM ${distinct_posts}
WHERE post_type IN ('story', 'ask', 'comment', 'job', 'poll')
  AND score IS NOT NULL AND author_username <> ''
QUALIFY rank_position <= 10
