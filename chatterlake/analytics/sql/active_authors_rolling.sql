-- Daily, trailing-week and first-time authors.
WITH active AS (
    SELECT DISTINCT platform, author_username AS author, date,
           min(date) OVER (PARTITION BY platform, author_username) AS debut
    FROM ${distinct_posts}
    WHERE author_username <> ''
)
SELECT d.platform, d.date,
       count(*) FILTER (a.date = d.date) AS daily_authors,
       count(DISTINCT author) AS weekly_authors,
       count(*) FILTER (debut = d.date) AS first_time_authors
FROM (SELECT DISTINCT platform, date FROM active) d
JOIN active a ON a.platform = d.platform AND a.date BETWEEN d.date - 6 AND d.date
GROUP BY d.platform, d.date
