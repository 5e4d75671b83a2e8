-- Each X post with its author's latest earlier sighting.
WITH sightings AS (
    SELECT user_name, created_at AS seen_at, arg_max(followers_count, seq) AS followers_count
    FROM ${parsed_x_rows}
    WHERE user_name <> '' AND created_at IS NOT NULL AND followers_count IS NOT NULL
    GROUP BY user_name, created_at
)
SELECT post_id, author_username, created_at, seen_at, followers_count
FROM (FROM ${distinct_posts} WHERE platform = 'X')
ASOF LEFT JOIN sightings ON author_username = user_name AND created_at >= seen_at
