-- Each item as it was first fetched.
FROM hn_items
WHERE id IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY id)
