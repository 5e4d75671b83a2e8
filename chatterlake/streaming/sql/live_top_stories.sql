-- Each day's ten best stories by their newest score.
WITH newest AS (
    FROM hn_items JOIN ${hn_conform_columns} USING (seq)
    WHERE id IS NOT NULL AND score IS NOT NULL AND created_iso IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY id)
)
SELECT left(created_iso, 10)::DATE AS date,
       row_number() OVER (PARTITION BY date ORDER BY score DESC, id::VARCHAR) AS rank_position,
       id::VARCHAR AS post_id, title, score
FROM newest
WHERE post_type = 'story'
QUALIFY rank_position <= 10
