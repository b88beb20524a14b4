WITH c AS (
  SELECT file, line_no, line, t, f,
         CASE WHEN regexp_matches(t, '^\s*$') THEN 'blank'
              WHEN starts_with(st, '#') THEN 'comment'
              WHEN len(f) = 2 AND regexp_matches(f[1], '^[0-9]+$') AND regexp_matches(f[2], '^[0-9]+$')
                   AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL THEN 'edge'
              ELSE 'rejected' END AS kind
  FROM (SELECT *, string_split_regex(st, '[ \t]+') AS f FROM (
          SELECT *, regexp_replace(t, '^\s+|\s+$', '', 'g') AS st FROM (
            SELECT *, regexp_replace(line, '\r$', '') AS t FROM edge_list_lines))))
SELECT file, line_no, CAST(f[1] AS BIGINT) AS source, CAST(f[2] AS BIGINT) AS target FROM c WHERE kind = 'edge'
