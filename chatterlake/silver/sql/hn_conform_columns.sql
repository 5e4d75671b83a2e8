-- Every raw HN row, cleaned. DuckDB cannot decode HTML, so only the entities listed are known.
WITH decoded AS (
    SELECT *, list_reduce(
        [[text, ''], ['&quot;', '"'], ['&#x27;', ''''], ['&apos;', ''''], ['&#x2F;', '/'],
         ['&lt;', '<'], ['&gt;', '>'], ['&nbsp;', chr(160)], ['&#128;', '€'], ['&hellip;', '…'],
         ['&eacute;', 'é'], ['&#x1F642;', '🙂']],
        lambda so_far, entity: [replace(so_far[1], entity[1], entity[2]), '']
    )[1].regexp_replace('&amp;?', '&', 'g') AS html,
    CASE WHEN time BETWEEN -62135596800 AND 253402300799
         THEN make_timestamp(time * 1000000) END AS created_at
    FROM hn_items
)
SELECT seq,
       nullif(html.regexp_replace('<[^>]+>', ' ', 'g').regexp_replace(' +', ' ', 'g')
           .regexp_replace('^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), '')
           AS clean_text,
       if(text <> '', clean_text, nullif(title, '')) AS content_text,
       if(type = 'story' AND regexp_matches(lower(title), '^[\pZ\t-\r\x1c-\x1f\x85]*ask hn:'),
          'ask', coalesce(type, 'unknown')) AS post_type,
       strftime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS created_iso,
       strftime(created_at, 'year=%Y/month=%m/day=%d') AS day_path
FROM decoded
