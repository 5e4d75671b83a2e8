-- Total and new users per platform on 2024-01-15, scored on eight cells each.
WITH counted AS (
    SELECT platform, count(*) AS total_users,
           count(*) FILTER (created_at::DATE = DATE '2024-01-15') AS new_users,
           3 * count(*) + count(karma_score) + count(is_verified) + count(followers_count)
               + 2 * count(created_at) AS filled
    FROM ${utc_users}
    GROUP BY platform
)
SELECT platform, DATE '2024-01-15' AS date, total_users, new_users,
       round_even(1250 * sum(filled) OVER () / sum(total_users) OVER (), 0) / 100 AS dq_score
FROM counted
