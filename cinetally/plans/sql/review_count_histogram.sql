-- Movies and reviews per power-of-two band of per-movie review counts.
WITH counts AS (
  SELECT movie_id, COUNT(*) AS n FROM reviews GROUP BY movie_id
), guessed AS (
  SELECT n, CAST(pow(2, floor(log2(n))) AS BIGINT) AS g FROM counts
), banded AS (
  SELECT n, CASE WHEN g * 2 <= n THEN g * 2 WHEN g > n THEN g // 2 ELSE g END AS band_low FROM guessed
)
SELECT band_low, band_low * 2 - 1 AS band_high, CAST(COUNT(*) AS BIGINT) AS movies,
       CAST(SUM(n) AS BIGINT) AS reviews
FROM banded GROUP BY band_low
