-- The first valid row of each id and run day.
FROM ${valid_hn_items}
QUALIFY seq = min(seq) OVER (PARTITION BY run_day, id)
