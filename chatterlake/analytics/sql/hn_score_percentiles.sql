-- Exact score percentiles per day and HN type.
WITH sorted AS (
    SELECT date, post_type, count(*) AS n_scored, avg(score) AS mean_score,
           list(score ORDER BY score) AS scores
    FROM ${distinct_posts}
    WHERE post_type IN ('story', 'ask', 'comment', 'job', 'poll') AND score IS NOT NULL
    GROUP BY date, post_type
)
SELECT date, post_type, n_scored, mean_score,
       scores[(50 * n_scored + 99) // 100] AS p50,
       scores[(90 * n_scored + 99) // 100] AS p90,
       scores[(99 * n_scored + 99) // 100] AS p99,
       scores[n_scored] AS max_score
FROM sorted
