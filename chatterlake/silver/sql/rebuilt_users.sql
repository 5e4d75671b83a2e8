-- The users that the raw rows of both sources give, without their ids.
SELECT username, NULL::VARCHAR AS user_id, 'X' AS platform, NULL::BIGINT AS karma_score,
       is_verified, created_at, followers_count
FROM ${daily_x_profiles}
QUALIFY run_day = max(run_day) OVER (PARTITION BY username)
UNION ALL
SELECT username, NULL, 'HackerNews', karma, NULL, make_timestamp(created * 1000000), NULL
FROM hn_profiles SEMI JOIN ${kept_hn_items} ON username = by_user
WHERE coalesce(created, 0) BETWEEN -62135596800 AND 253402300799
