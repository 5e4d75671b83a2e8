-- The raw HN rows that can become a post, repeats included.
FROM hn_items
WHERE id IS NOT NULL
  AND time >= epoch(run_day) AND time < epoch(run_day + 1)
  AND type IN ('story', 'ask', 'comment', 'job', 'poll')
