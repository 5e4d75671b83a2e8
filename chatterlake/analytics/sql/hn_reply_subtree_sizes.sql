-- The descendants of every item that has any.
WITH items AS ${distinct_hn_items}
SELECT top.id, top.type, count(*) FILTER (distance = 1) AS n_direct, count(*) AS n_descendants,
       max(distance) AS height, max(reply.time) AS last_reply_time
FROM ${hn_ancestors} a
JOIN items top ON top.id = ancestor
JOIN items reply ON reply.id = a.id
WHERE distance > 0
GROUP BY top.id, top.type
