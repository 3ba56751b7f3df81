-- Average rating and number of reviews per movie and load year.
SELECT movie_id, CAST(year(loaded_at) AS INTEGER) AS load_year,
       SUM(rating) / COUNT(*) AS avg_rating, CAST(COUNT(*) AS BIGINT) AS review_count
FROM reviews GROUP BY ALL
