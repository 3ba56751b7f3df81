-- The popularity report as count<TAB>title lines.
WITH stats AS (
  SELECT movie_id, CAST(COUNT(*) AS BIGINT) AS review_count FROM reviews GROUP BY movie_id
), titles AS (
  SELECT movie_id, MAX(COALESCE(title, '')) AS title FROM movies GROUP BY movie_id
)
SELECT CAST(s.review_count AS VARCHAR) || chr(9) || COALESCE(t.title, '') AS line
FROM stats s LEFT JOIN titles t ON s.movie_id = t.movie_id
