-- The posts that the raw rows of both sources give.
FROM ${silver_x_posts}
UNION ALL
FROM ${silver_hn_posts}
