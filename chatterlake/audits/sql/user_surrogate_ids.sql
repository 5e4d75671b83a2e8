-- A lasting id for every known user.
WITH known AS (
    SELECT platform, username FROM stored_users
    UNION SELECT 'HackerNews', username FROM hn_profiles
    UNION SELECT 'X', user_name FROM x_rows WHERE user_name <> ''
)
SELECT platform, username,
       left(sha256(platform || '|' || username), 32)::UUID::VARCHAR AS user_id,
       stored_users.user_id AS stored_user_id
FROM known LEFT JOIN stored_users USING (platform, username)
