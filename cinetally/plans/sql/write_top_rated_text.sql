-- The top-rated report as title<TAB>average<TAB>count lines, 16-decimal average.
WITH stats AS (
  SELECT movie_id, SUM(rating) / COUNT(*) AS avg_rating, CAST(COUNT(*) AS BIGINT) AS review_count
  FROM reviews GROUP BY movie_id
), titles AS (
  SELECT movie_id, MAX(COALESCE(title, '')) AS title FROM movies GROUP BY movie_id
)
SELECT COALESCE(t.title, '') || chr(9)
       || CAST(CAST(CAST(s.avg_rating AS VARCHAR) AS DECIMAL(38, 16)) AS VARCHAR) || chr(9)
       || CAST(s.review_count AS VARCHAR) AS line
FROM stats s LEFT JOIN titles t ON s.movie_id = t.movie_id
WHERE s.review_count > 10 AND s.avg_rating > 4.0 AND NOT isnan(s.avg_rating)
