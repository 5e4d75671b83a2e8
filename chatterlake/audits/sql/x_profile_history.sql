-- Each X name's versions.
WITH changes AS (
    FROM ${daily_x_profiles}
    WINDOW days AS (PARTITION BY username ORDER BY run_day)
    QUALIFY row_number() OVER days = 1
         OR followers_count IS DISTINCT FROM lag(followers_count) OVER days
         OR is_verified IS DISTINCT FROM lag(is_verified) OVER days
)
SELECT username, run_day AS valid_from,
       lead(run_day) OVER (PARTITION BY username ORDER BY run_day) AS valid_to,
       followers_count, is_verified
FROM changes
