-- Every review with the number and the average of its movie's strictly earlier reviews.
SELECT user_id, movie_id, rating, loaded_at AT TIME ZONE 'UTC' AS loaded_at,
       CAST(COUNT(*) OVER earlier AS BIGINT) AS reviews_before,
       SUM(rating) OVER earlier / NULLIF(COUNT(*) OVER earlier, 0) AS average_before
FROM reviews
WINDOW earlier AS (PARTITION BY movie_id ORDER BY epoch_us(loaded_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
