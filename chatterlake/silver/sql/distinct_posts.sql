-- Each post as it was first stored, with its platform and the day it was written.
SELECT *,
       if(post_type IN ('tweet', 'retweet'), 'X', 'HackerNews') AS platform,
       created_at::DATE AS date
FROM ${utc_posts}
QUALIFY run_day = min(run_day) OVER (PARTITION BY post_id)
