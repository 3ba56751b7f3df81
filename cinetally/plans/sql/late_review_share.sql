-- Per UTC load day: reviews, reviews loaded more than a day after rating, and their share.
WITH days AS (
  SELECT DATE '1970-01-01' + CAST(floor(epoch_us(loaded_at) / 86400000000) AS INTEGER) AS load_day,
         epoch(loaded_at) - epoch(rated_at) > 86400 AS late
  FROM reviews
)
SELECT load_day,
       CAST(COUNT(*) AS BIGINT) AS reviews,
       CAST(COUNT(*) FILTER (WHERE late) AS BIGINT) AS late_reviews,
       COUNT(*) FILTER (WHERE late) / COUNT(*) AS late_share
FROM days
GROUP BY load_day
