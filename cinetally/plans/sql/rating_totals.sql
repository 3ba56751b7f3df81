-- Rating sum and review count per movie.
SELECT movie_id, SUM(rating) AS rating_sum, CAST(COUNT(*) AS BIGINT) AS review_count
FROM reviews
GROUP BY movie_id
