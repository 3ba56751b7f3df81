-- One title per catalog id; a NULL title reads as empty.
SELECT movie_id, MAX(COALESCE(title, '')) AS title
FROM movies
GROUP BY movie_id
