-- The X users' values after all rows.
SELECT username, followers_count, is_verified, created_at FROM ${silver_x_users}
