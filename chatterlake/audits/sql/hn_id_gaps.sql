-- The ranges between fetched ids.
SELECT id + 1 AS gap_start, lead(id) OVER (ORDER BY id) - 1 AS gap_end,
       gap_end - gap_start + 1 AS n_missing
FROM (SELECT DISTINCT id FROM hn_items WHERE id IS NOT NULL)
QUALIFY n_missing > 0
