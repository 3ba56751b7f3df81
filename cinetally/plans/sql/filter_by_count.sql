-- Movies with more than 10 reviews.
SELECT movie_id, CAST(COUNT(*) AS BIGINT) AS review_count
FROM reviews
GROUP BY movie_id
HAVING COUNT(*) > 10
