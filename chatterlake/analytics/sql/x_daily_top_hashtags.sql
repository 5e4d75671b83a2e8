-- Each day's ten most used hashtags. \B before '#' means that no word character precedes it.
WITH uses AS (
    SELECT date, post_id, lower(unnest(regexp_extract_all(content_text, '\B#(\w+)', 1))) AS hashtag
    FROM ${distinct_posts}
    WHERE platform = 'X'
),
counted AS (SELECT date, hashtag, count(DISTINCT post_id) AS n_posts FROM uses GROUP BY ALL)
SELECT date, row_number() OVER (PARTITION BY date ORDER BY n_posts DESC, hashtag) AS rank_position,
       hashtag, n_posts
FROM counted
QUALIFY rank_position <= 10
