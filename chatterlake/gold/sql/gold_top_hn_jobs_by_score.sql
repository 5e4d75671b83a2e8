-- Each day's ten best-scored job posts.
SELECT * EXCLUDE (post_type) FROM ${best_scored_posts} WHERE post_type = 'job'
