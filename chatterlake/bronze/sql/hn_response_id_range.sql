-- The ids of 2024-01-15, from the last earlier item up to the highest id.
WITH items AS ${hn_response_items}
SELECT coalesce(
           (SELECT item_id FROM items WHERE time < epoch(DATE '2024-01-15')
            ORDER BY time DESC, item_id DESC LIMIT 1),
           (SELECT min(item_id) FROM items
            WHERE time IS NOT NULL AND item_id >= (SELECT max(item_id) - 30000 FROM hn_responses)),
           (SELECT max(item_id) FROM hn_responses)
       ) AS start_id,
       (SELECT max(item_id) FROM hn_responses) AS max_id
