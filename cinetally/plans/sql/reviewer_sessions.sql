-- Every reviewer's ratings, cut where more than seven days lie between two of them.
WITH paused AS (
  SELECT user_id, movie_id, rated_at,
         COALESCE(epoch_us(rated_at) - epoch_us(LAG(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at)) > 604800000000, TRUE) AS starts
  FROM reviews WHERE rated_at IS NOT NULL
), numbered AS (
  SELECT *, SUM(CAST(starts AS INTEGER)) OVER (PARTITION BY user_id ORDER BY rated_at) AS spell FROM paused
)
SELECT user_id, MIN(rated_at) AT TIME ZONE 'UTC' AS started_at, MAX(rated_at) AT TIME ZONE 'UTC' AS ended_at,
       COUNT(*) AS review_count, COUNT(DISTINCT movie_id) AS movie_count
FROM numbered GROUP BY user_id, spell
