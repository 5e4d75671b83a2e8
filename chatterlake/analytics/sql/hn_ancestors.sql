-- Every item with each item above it in its thread, itself included.
WITH RECURSIVE items AS ${distinct_hn_items},
links AS (SELECT c.id, c.parent FROM items c JOIN items p ON p.id = c.parent AND p.id < c.id),
above(id, ancestor, distance) AS (
    SELECT id, id, 0::BIGINT FROM items
    UNION ALL
    SELECT above.id, parent, distance + 1 FROM above JOIN links ON links.id = ancestor
)
FROM above
