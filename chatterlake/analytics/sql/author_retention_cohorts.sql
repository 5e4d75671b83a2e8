-- Each week's newcomers who post in each later week.
WITH active AS (
    SELECT DISTINCT platform, author_username, date_trunc('week', date)::DATE AS week,
           min(week) OVER (PARTITION BY platform, author_username) AS cohort_week
    FROM ${distinct_posts}
    WHERE author_username <> ''
),
cohorts AS (
    SELECT platform, cohort_week, count(DISTINCT author_username) AS cohort_size
    FROM active
    GROUP BY ALL
)
SELECT platform, cohort_week, (week - cohort_week) // 7 AS week_offset,
       count(*) AS active_authors, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (platform, cohort_week)
GROUP BY platform, cohort_week, week, cohort_size
