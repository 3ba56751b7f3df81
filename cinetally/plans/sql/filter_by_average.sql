-- Movies whose average is above 4.0; NaN never passes.
SELECT * FROM (
  SELECT movie_id, SUM(rating) / COUNT(*) AS avg_rating, CAST(COUNT(*) AS BIGINT) AS review_count
  FROM reviews GROUP BY movie_id
) WHERE avg_rating > 4.0 AND NOT isnan(avg_rating)
