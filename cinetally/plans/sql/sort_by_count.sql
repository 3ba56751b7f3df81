-- Review counts per movie, least reviewed first.
SELECT movie_id, CAST(COUNT(*) AS BIGINT) AS review_count
FROM reviews
GROUP BY movie_id
ORDER BY review_count, movie_id
