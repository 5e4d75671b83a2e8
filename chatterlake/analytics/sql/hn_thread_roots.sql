-- Every item's farthest ancestor.
SELECT a.id, ancestor AS root_id, distance AS depth, type AS root_type,
       parent IS NOT NULL AS is_cut_off
FROM ${hn_ancestors} a JOIN ${distinct_hn_items} root ON root.id = ancestor
QUALIFY distance = max(distance) OVER (PARTITION BY a.id)
