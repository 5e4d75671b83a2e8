-- How many days raw rows lie before their run day.
WITH lags AS (
    SELECT 'hackernews' AS source, run_day,
           (epoch(run_day) / 86400 - floor(time / 86400))::BIGINT AS lag
    FROM hn_items
    UNION ALL
    SELECT 'twitter', run_day, run_day - created_at::DATE FROM ${parsed_x_rows}
)
SELECT source, run_day,
       CASE sign(lag) WHEN -1 THEN 'early' WHEN 0 THEN 'on_day' WHEN 1 THEN 'late'
                      ELSE 'undated' END AS lateness,
       count(*) AS n_rows, max(lag) AS max_lag_days, avg(lag) AS mean_lag_days
FROM lags
GROUP BY ALL
