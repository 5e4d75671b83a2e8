-- HN and X users with the same plain name.
WITH named AS (
    SELECT *, username
        .regexp_replace('^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
        .translate('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM stored_users
)
SELECT h.username AS hn_username, x.username AS x_username, h.username = x.username AS exact_match,
       h.karma_score, x.followers_count, x.is_verified
FROM named h JOIN named x USING (plain)
WHERE h.platform = 'HackerNews' AND x.platform = 'X' AND plain <> ''
