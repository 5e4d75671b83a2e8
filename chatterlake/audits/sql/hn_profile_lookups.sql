-- The profile lookups of each run day.
SELECT run_day, username, username IN (SELECT username FROM hn_profiles) AS found,
       row_number() OVER (PARTITION BY username ORDER BY run_day) AS attempt
FROM (SELECT DISTINCT run_day, by_user AS username FROM ${kept_hn_items} WHERE by_user IS NOT NULL)
WHERE username NOT IN (SELECT username FROM stored_users WHERE platform = 'HackerNews')
QUALIFY attempt = 1 OR NOT found
