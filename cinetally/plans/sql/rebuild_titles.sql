-- Catalog titles rebuilt from the middle fields of each data line, quotes kept.
WITH split AS (
  SELECT file, line_no,
         CASE WHEN regexp_matches(line, '^,+$') THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM movie_lines WHERE line_no > 0
)
SELECT file, line_no,
       CASE WHEN len(f) = 2 THEN f[2]
            WHEN len(f) > 2 THEN array_to_string(f[2:len(f) - 1], ',')
            ELSE NULL END AS title
FROM split
