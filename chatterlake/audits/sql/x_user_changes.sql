-- The X users that the loads add or alter.
SELECT username, if(o.user_id IS NULL, 'insert', 'update') AS change_type,
       o.followers_count AS old_followers, n.followers_count AS new_followers,
       o.is_verified AS old_verified, n.is_verified AS new_verified,
       o.created_at AS old_created_at, n.created_at AS new_created_at,
       old_followers IS NOT NULL AND new_followers IS NULL
           OR old_verified IS NOT NULL AND new_verified IS NULL
           OR old_created_at IS NOT NULL AND new_created_at IS NULL AS lost_value
FROM ${silver_x_users} n LEFT JOIN ${utc_users} o USING (platform, username)
WHERE change_type = 'insert'
   OR old_followers IS DISTINCT FROM new_followers
   OR old_verified IS DISTINCT FROM new_verified
   OR old_created_at IS DISTINCT FROM new_created_at
