-- The authors who are not stored and have a usable profile, with their first post.
SELECT username, karma AS karma_score, make_timestamp(created * 1000000) AS created_at,
       min(seq) AS first_seq, arg_min(run_day, seq) AS first_run_day
FROM ${kept_hn_items} JOIN hn_profiles ON username = by_user
WHERE coalesce(created, 0) BETWEEN -62135596800 AND 253402300799
  AND username NOT IN (SELECT username FROM stored_users WHERE platform = 'HackerNews')
GROUP BY username, karma, created
