-- Each name's best row of each run day.
SELECT run_day, user_name AS username, is_verified, user_created_at AS created_at, followers_count
FROM ${parsed_x_rows}
WHERE user_name <> ''
QUALIFY row_number() OVER (
    PARTITION BY run_day, user_name ORDER BY coalesce(nullif(followers_count, 0), -1) DESC, seq) = 1
