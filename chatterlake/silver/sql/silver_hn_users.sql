-- The HN users after all loads.
FROM ${utc_users}
WHERE platform = 'HackerNews'
UNION ALL
SELECT username, left(sha256('HackerNews|' || username), 32)::UUID::VARCHAR, 'HackerNews',
       karma_score, NULL, created_at, NULL
FROM ${first_seen_hn_users}
