-- Movie id and rating of every review data line as numbers.
WITH split AS (
  SELECT file, line_no,
         CASE WHEN regexp_matches(line, '^,+$') THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM review_lines WHERE line_no > 0
)
SELECT file, line_no, CAST(f[2] AS INTEGER) AS movie_id, CAST(trim(f[3]) AS DOUBLE) AS rating
FROM split
