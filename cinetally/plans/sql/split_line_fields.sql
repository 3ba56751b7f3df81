-- Every catalog and review line cut at its commas, trailing empty fields removed.
SELECT file, line_no,
       CASE WHEN regexp_matches(line, '^,+$') THEN CAST([] AS VARCHAR[])
            ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields
FROM (SELECT file, line_no, line FROM movie_lines
      UNION ALL SELECT file, line_no, line FROM review_lines)
