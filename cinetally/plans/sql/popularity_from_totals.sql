-- Popularity report from saved partial totals.
WITH stats AS (
  SELECT movie_id, CAST(SUM(review_count) AS BIGINT) AS review_count FROM review_totals GROUP BY movie_id
), titles AS (
  SELECT movie_id, MAX(COALESCE(title, '')) AS title FROM movies GROUP BY movie_id
)
SELECT s.review_count, COALESCE(t.title, '') AS title
FROM stats s LEFT JOIN titles t ON s.movie_id = t.movie_id
WHERE s.review_count > 0
ORDER BY s.review_count, title
