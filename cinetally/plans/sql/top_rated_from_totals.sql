-- Top-rated report from saved partial totals: total sum over total count.
WITH stats AS (
  SELECT movie_id, SUM(rating_sum) / SUM(review_count) AS avg_rating,
         CAST(SUM(review_count) AS BIGINT) AS review_count
  FROM review_totals GROUP BY movie_id
), titles AS (
  SELECT movie_id, MAX(COALESCE(title, '')) AS title FROM movies GROUP BY movie_id
)
SELECT COALESCE(t.title, '') AS title, s.avg_rating, s.review_count
FROM stats s LEFT JOIN titles t ON s.movie_id = t.movie_id
WHERE s.review_count > 10 AND s.avg_rating > 4.0 AND NOT isnan(s.avg_rating)
ORDER BY s.avg_rating, title
