-- The raw rows that make no post, with the first reason that fits.
WITH judged AS (
    SELECT 'hackernews' AS source, seq, run_day, id::VARCHAR AS post_id,
           CASE WHEN time IS NULL THEN 'no_time'
                WHEN time < epoch(run_day) OR time >= epoch(run_day + 1) THEN 'other_day'
                WHEN coalesce(type, '') NOT IN ('story', 'ask', 'comment', 'job', 'poll')
                    THEN 'bad_type'
                WHEN id IS NULL THEN 'no_id' END AS fault
    FROM hn_items
    UNION ALL
    SELECT 'twitter', seq, run_day, post_id, CASE WHEN created_at IS NULL THEN 'bad_date' END
    FROM ${parsed_x_rows}
)
SELECT source, seq, run_day, coalesce(fault, 'duplicate') AS reason,
       CASE WHEN fault IS NULL
            THEN min(seq) OVER (PARTITION BY source, run_day, post_id, fault) END AS kept_seq
FROM judged
QUALIFY fault IS NOT NULL OR seq > kept_seq
