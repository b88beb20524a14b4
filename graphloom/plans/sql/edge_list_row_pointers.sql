WITH c AS (
  SELECT file, line_no, line, t, f,
         CASE WHEN regexp_matches(t, '^\s*$') THEN 'blank'
              WHEN starts_with(st, '#') THEN 'comment'
              WHEN len(f) = 2 AND regexp_matches(f[1], '^[0-9]+$') AND regexp_matches(f[2], '^[0-9]+$')
                   AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL THEN 'edge'
              ELSE 'rejected' END AS kind
  FROM (SELECT *, string_split_regex(st, '[ \t]+') AS f FROM (
          SELECT *, regexp_replace(t, '^\s+|\s+$', '', 'g') AS st FROM (
            SELECT *, regexp_replace(line, '\r$', '') AS t FROM edge_list_lines)))),
e AS (SELECT file, CAST(f[1] AS BIGINT) AS a, CAST(f[2] AS BIGINT) AS b FROM c WHERE kind = 'edge'),
nodes AS (SELECT file, x, row_number() OVER (PARTITION BY file ORDER BY x) - 1 AS ix
          FROM (SELECT DISTINCT file, x FROM (SELECT file, a AS x FROM e UNION ALL SELECT file, b FROM e))),
ends AS (SELECT file, a AS x FROM e WHERE a <> b UNION ALL SELECT file, b FROM e WHERE a <> b),
d AS (SELECT n.file, n.ix + 1 AS pos, count(*) AS k FROM ends JOIN nodes n USING (file, x) GROUP BY n.file, n.ix),
r AS (SELECT file, ix + 1 AS pos FROM nodes UNION ALL SELECT DISTINCT file, 0 FROM edge_list_lines)
SELECT r.file, r.pos, CAST(sum(coalesce(d.k, 0)) OVER (PARTITION BY r.file ORDER BY r.pos) AS BIGINT) AS ptr
FROM r LEFT JOIN d USING (file, pos)
