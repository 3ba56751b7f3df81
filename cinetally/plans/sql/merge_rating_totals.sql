-- Partial totals merged per movie.
SELECT movie_id, SUM(rating_sum) AS rating_sum, CAST(SUM(review_count) AS BIGINT) AS review_count
FROM review_totals
GROUP BY movie_id
