-- The three tables about users, in one shape.
SELECT 'daily_users_metric' AS table_name, date, platform AS category,
       0::BIGINT AS rank_position, NULL::VARCHAR AS subject, total_users AS amount, dq_score
FROM ${gold_daily_users_metric}
UNION ALL
SELECT 'top_x_users_by_followers', date, '', rank_position, username, followers_count, dq_score
FROM ${gold_top_x_users_by_followers}
UNION ALL
SELECT 'top_hn_users_by_karma', date, rank_type, rank_position, username, karma_score, dq_score
FROM ${gold_top_hn_users_by_karma}
