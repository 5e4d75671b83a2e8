-- The users metric as it stood after each run day.
WITH days AS (SELECT run_day AS date FROM hn_items UNION SELECT run_day FROM x_rows),
debuts AS (SELECT by_user AS username, min(run_day) AS run_day FROM ${kept_hn_items} GROUP BY ALL),
states AS (
    SELECT *, DATE '0001-01-01' AS run_day FROM ${utc_users}
    UNION ALL BY NAME
    SELECT *, 'X' AS platform FROM ${daily_x_profiles}
    UNION ALL BY NAME
    SELECT *, 'HackerNews' AS platform FROM ${first_seen_hn_users} JOIN debuts USING (username)
),
standing AS (
    FROM days JOIN states ON run_day <= date
    QUALIFY run_day = max(run_day) OVER (PARTITION BY date, platform, username)
),
counted AS (
    SELECT platform, date, count(*) AS total_users,
           count(*) FILTER (created_at::DATE = date) AS new_users,
           3 * count(*) + count(karma_score) + count(is_verified) + count(followers_count)
               + 2 * count(created_at) AS filled
    FROM standing
    GROUP BY platform, date
)
SELECT platform, date, total_users, new_users,
       round_even(1250 * sum(filled) OVER day / sum(total_users) OVER day, 0) / 100 AS dq_score
FROM counted
WINDOW day AS (PARTITION BY date)
