-- Of the reviewers first seen in a month, how many review in each later month.
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS DATE) AS month FROM reviews
), cohorts AS (
  SELECT user_id, MIN(month) AS cohort_month FROM active GROUP BY user_id
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, COUNT(*) AS reviewers,
       (SELECT COUNT(*) FROM cohorts c WHERE c.cohort_month = k.cohort_month) AS cohort_size
FROM active JOIN cohorts k USING (user_id) GROUP BY ALL
