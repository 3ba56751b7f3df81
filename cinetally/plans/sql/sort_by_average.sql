-- Averages per movie, lowest first, NaN last.
SELECT movie_id, SUM(rating) / COUNT(*) AS avg_rating, CAST(COUNT(*) AS BIGINT) AS review_count
FROM reviews
GROUP BY movie_id
ORDER BY isnan(avg_rating), avg_rating, movie_id
