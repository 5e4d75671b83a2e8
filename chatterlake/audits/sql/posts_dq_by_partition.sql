-- Completeness of the stored posts per run day and type.
SELECT run_day, post_type, count(*) AS n_posts,
       n_posts - count(author_username) AS null_authors,
       n_posts - count(content_text) AS null_texts,
       n_posts - count(score) AS null_scores,
       round_even(
           10000 * (6 * n_posts - null_authors - null_texts - null_scores) / (6 * n_posts), 0
       ) / 100 AS dq_score
FROM stored_posts
GROUP BY run_day, post_type
