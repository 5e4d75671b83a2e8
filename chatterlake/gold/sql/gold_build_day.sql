-- All six tables for 2024-01-15.
FROM ${post_tables_listing} WHERE date = DATE '2024-01-15'
UNION ALL
FROM ${user_tables_listing}
