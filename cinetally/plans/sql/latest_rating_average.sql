-- Average of each user's latest rating of a movie (latest rated_at, else loaded_at; then loaded_at; then rating).
WITH ranked AS (
  SELECT user_id, movie_id, rating,
         ROW_NUMBER() OVER (PARTITION BY user_id, movie_id
                            ORDER BY COALESCE(rated_at, loaded_at) DESC, loaded_at DESC, rating DESC) AS rn
  FROM reviews
)
SELECT movie_id, AVG(rating) AS avg_latest_rating, CAST(COUNT(*) AS BIGINT) AS rater_count
FROM ranked WHERE rn = 1
GROUP BY movie_id
