-- Catalog data lines with fewer than two fields or an id that is not a 32-bit integer.
WITH split AS (
  SELECT file, line_no, line,
         CASE WHEN regexp_matches(line, '^,+$') THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM movie_lines WHERE line_no > 0
)
SELECT file, line_no, line FROM split
WHERE NOT (len(f) >= 2 AND COALESCE(regexp_matches(f[1], '^[+-]?[0-9]+$')
                                    AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL, false))
