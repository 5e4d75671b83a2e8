-- Every raw X row, parsed.
WITH tidy AS (
    SELECT seq, is_retweet,
           sha256(concat(user_name, '|', date, '|', text)) AS post_id,
           trim(regexp_replace(
               COLUMNS(['date', 'user_created', 'user_followers', 'user_verified']),
               '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'))
    FROM x_rows
),
parsed AS (
    SELECT * EXCLUDE (date, user_created),
           CASE WHEN COLUMNS(['date', 'user_created'])
                     SIMILAR TO '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d'
                 AND COLUMNS(['date', 'user_created']) NOT LIKE '0000%'
                THEN try_strptime(COLUMNS(['date', 'user_created']), '%Y-%m-%d %H:%M:%S') END,
           CASE WHEN user_followers SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
                THEN trunc(try_cast(user_followers AS DOUBLE)) END AS followers
    FROM tidy
)
SELECT seq, post_id,
       if(is_retweet = 'True', 'retweet', 'tweet') AS post_type,
       date AS created_at,
       user_created AS user_created_at,
       try_cast(followers AS BIGINT) AS followers_count,
       lower(user_verified) = 'true' AS is_verified
FROM parsed
