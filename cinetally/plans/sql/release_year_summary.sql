-- Per release year in the catalog title: reviewed movies, reviews, average rating, top-rated movies.
WITH stats AS (
  SELECT movie_id, SUM(rating) AS rating_sum, COUNT(*) AS review_count FROM reviews GROUP BY movie_id
), titles AS (
  SELECT movie_id, MAX(COALESCE(title, '')) AS title FROM movies GROUP BY movie_id
), per_movie AS (
  SELECT NULLIF(regexp_extract(COALESCE(t.title, ''), '\(([0-9]{4})\)[ \t]*$', 1), '') AS year_text,
         s.rating_sum, s.review_count,
         s.review_count > 10 AND s.rating_sum / s.review_count > 4.0
           AND NOT isnan(s.rating_sum / s.review_count) AS passes
  FROM stats s LEFT JOIN titles t ON s.movie_id = t.movie_id
)
SELECT CAST(year_text AS INTEGER) AS release_year,
       CAST(COUNT(*) AS BIGINT) AS movies,
       CAST(SUM(review_count) AS BIGINT) AS reviews,
       SUM(rating_sum) / SUM(review_count) AS avg_rating,
       CAST(COUNT(*) FILTER (WHERE passes) AS BIGINT) AS top_rated_movies
FROM per_movie
GROUP BY year_text
