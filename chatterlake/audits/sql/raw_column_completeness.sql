-- Nulls and empty texts per source, run day and field.
WITH cells AS (
    SELECT 'hackernews' AS source, run_day,
           unnest(['id', 'time', 'type', 'by_user', 'title', 'text', 'score']) AS column_name,
           unnest([id::VARCHAR, time::VARCHAR, type, by_user, title, text, score::VARCHAR]) AS cell
    FROM hn_items
    UNION ALL
    SELECT 'twitter', run_day,
           unnest(['user_name', 'user_created', 'user_followers', 'user_verified', 'date', 'text',
                   'is_retweet']),
           unnest([user_name, user_created, user_followers, user_verified, date, text, is_retweet])
    FROM x_rows
)
SELECT source, run_day, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
       count(*) FILTER (cell = '') AS n_empty,
       round_even(10000 * count(cell) / count(*), 0) / 100 AS dq_score
FROM cells
GROUP BY source, run_day, column_name
