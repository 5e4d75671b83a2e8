-- Comments written within an hour of the item they answer.
WITH items AS ${distinct_hn_items}
SELECT r.id AS reply_id, p.id AS parent_id, r.by_user AS reply_author, p.by_user AS parent_author,
       r.time - p.time AS delay_seconds
FROM items r JOIN items p ON p.id = r.parent AND p.id <> r.id
WHERE r.type = 'comment' AND r.time::HUGEINT - p.time BETWEEN 0 AND 3600
