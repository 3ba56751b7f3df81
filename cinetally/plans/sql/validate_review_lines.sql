-- Review data lines lacking a readable movie id or rating.
WITH split AS (
  SELECT file, line_no, line,
         CASE WHEN regexp_matches(line, '^,+$') THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM review_lines WHERE line_no > 0
)
SELECT file, line_no, line FROM split
WHERE NOT (len(f) >= 3
           AND COALESCE(regexp_matches(f[2], '^[+-]?[0-9]+$') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL, false)
           AND COALESCE(regexp_matches(f[3], '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*$'), false))
