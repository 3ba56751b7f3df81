-- Reviews and reviewers per genre and year, per genre, per year and overall.
WITH genres AS (
  SELECT DISTINCT movie_id, genre FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) WHERE genre <> ''
), placed AS (
  SELECT COALESCE(genre, '(unknown)') AS genre, CAST(year(loaded_at) AS INTEGER) AS load_year, user_id
  FROM reviews LEFT JOIN genres USING (movie_id)
)
SELECT genre, load_year, COUNT(*) AS review_count, COUNT(DISTINCT user_id) AS reviewers
FROM placed GROUP BY GROUPING SETS ((genre, load_year), (genre))
UNION ALL
SELECT NULL, CAST(year(loaded_at) AS INTEGER) AS load_year, COUNT(*), COUNT(DISTINCT user_id)
FROM reviews GROUP BY GROUPING SETS ((load_year), ())
