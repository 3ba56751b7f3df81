-- NaN is compared as text: Parquet statistics leave NaN out, and DuckDB would drop isnan() as always false.
WITH fans AS (
    SELECT DISTINCT user_id, movie_id FROM reviews WHERE rating > 4.0 AND CAST(rating AS VARCHAR) <> 'nan'
), sizes AS (
    SELECT movie_id, count(*) AS fans FROM fans GROUP BY movie_id HAVING count(*) > 10
), shared AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS shared_fans
    FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id
), placed AS (
    SELECT s.movie_id, s.similar_id, s.shared_fans,
           s.shared_fans / (m.fans + o.fans - s.shared_fans) AS similarity
    FROM shared s JOIN sizes m ON s.movie_id = m.movie_id JOIN sizes o ON s.similar_id = o.movie_id
)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS INTEGER) AS place,
       similar_id, shared_fans, similarity
FROM placed
QUALIFY place <= 10
