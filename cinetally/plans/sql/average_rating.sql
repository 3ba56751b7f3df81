-- Average rating and review count per movie.
SELECT movie_id, SUM(rating) / COUNT(*) AS avg_rating, CAST(COUNT(*) AS BIGINT) AS review_count
FROM reviews
GROUP BY movie_id
