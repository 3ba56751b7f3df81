-- Per genre of the pipe-separated genres field: reviewed movies, reviews, average rating, top-rated movies.
WITH stats AS (
  SELECT movie_id, SUM(rating) AS rating_sum, COUNT(*) AS review_count FROM reviews GROUP BY movie_id
), genres AS (
  SELECT movie_id, MAX(genres) AS genres FROM movies GROUP BY movie_id
), per_movie AS (
  SELECT g.genres, s.rating_sum, s.review_count,
         s.review_count > 10 AND s.rating_sum / s.review_count > 4.0
           AND NOT isnan(s.rating_sum / s.review_count) AS passes
  FROM stats s LEFT JOIN genres g ON s.movie_id = g.movie_id
), exploded AS (
  SELECT unnest(list_distinct(string_split(genres, '|'))) AS genre, rating_sum, review_count, passes
  FROM per_movie WHERE genres IS NOT NULL
  UNION ALL
  SELECT NULL, rating_sum, review_count, passes FROM per_movie WHERE genres IS NULL
)
SELECT genre, CAST(COUNT(*) AS BIGINT) AS movies, CAST(SUM(review_count) AS BIGINT) AS reviews,
       SUM(rating_sum) / SUM(review_count) AS avg_rating,
       CAST(COUNT(*) FILTER (WHERE passes) AS BIGINT) AS top_rated_movies
FROM exploded GROUP BY genre
