-- Review rows per movie.
SELECT movie_id, CAST(COUNT(*) AS BIGINT) AS review_count
FROM reviews
GROUP BY movie_id
