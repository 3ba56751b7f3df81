-- Catalog titles without one wrapping double quote at each end.
SELECT movie_id, regexp_replace(title, '^"|"$', '', 'g') AS title
FROM movies
