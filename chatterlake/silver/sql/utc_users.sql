-- The stored users, with times as plain UTC timestamps.
SELECT username, user_id, platform, karma_score, is_verified,
       make_timestamp(epoch_us(created_at)) AS created_at, followers_count
FROM stored_users
