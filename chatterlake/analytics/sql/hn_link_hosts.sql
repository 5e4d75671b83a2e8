-- Stories, authors and scores per linked site.
SELECT regexp_extract(url, '(?i)^https?://([^/?#:]*)', 1)
           .translate('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           .regexp_replace('^www\.', '') AS host,
       count(*) AS n_stories, count(DISTINCT nullif(by_user, '')) AS n_authors,
       avg(score) AS mean_score, max(score) AS best_score
FROM ${distinct_hn_items}
WHERE type = 'story' AND host <> ''
GROUP BY host
