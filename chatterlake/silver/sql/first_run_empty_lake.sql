-- Rows per partition of a lake built from the raw rows alone.
SELECT 'posts' AS table_name, strftime(run_day, 'year=%Y/month=%m/day=%d') AS partition_path,
       count(*) AS row_count
FROM ${rebuilt_posts}
GROUP BY run_day
UNION ALL
SELECT 'users', 'platform=X', count(DISTINCT user_name)
FROM x_rows
WHERE user_name <> ''
HAVING count(*) > 0
UNION ALL
SELECT 'users', 'platform=HackerNews', count(*)
FROM hn_profiles SEMI JOIN ${kept_hn_items} ON username = by_user
WHERE coalesce(created, 0) BETWEEN -62135596800 AND 253402300799
HAVING count(*) > 0
