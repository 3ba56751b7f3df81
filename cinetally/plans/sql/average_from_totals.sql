-- Average per movie from partial totals: total sum over total count.
SELECT movie_id, SUM(rating_sum) / SUM(review_count) AS avg_rating,
       CAST(SUM(review_count) AS BIGINT) AS review_count
FROM review_totals
GROUP BY movie_id
