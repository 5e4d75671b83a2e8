-- Each day's ten best-scored stories.
SELECT * EXCLUDE (post_type) FROM ${best_scored_posts} WHERE post_type = 'story'
