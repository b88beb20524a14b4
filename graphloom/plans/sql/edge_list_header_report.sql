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
h AS (SELECT file, arg_min(struct_pack(n := TRY_CAST(regexp_extract(t, '^# Nodes: ([0-9]+) Edges: ([0-9]+)$', 1) AS BIGINT),
                                       m := TRY_CAST(regexp_extract(t, '^# Nodes: ([0-9]+) Edges: ([0-9]+)$', 2) AS BIGINT)), line_no) AS d
      FROM c WHERE regexp_matches(t, '^# Nodes: ([0-9]+) Edges: ([0-9]+)$') GROUP BY file),
e AS (SELECT file, CAST(f[1] AS BIGINT) AS a, CAST(f[2] AS BIGINT) AS b FROM c WHERE kind = 'edge'),
ids AS (SELECT file, count(DISTINCT x) AS n FROM (SELECT file, a AS x FROM e UNION ALL SELECT file, b FROM e) GROUP BY file),
p AS (SELECT file, count(*) FILTER (WHERE kind = 'edge') AS parsed, count(*) FILTER (WHERE kind = 'rejected') AS rejected
      FROM c GROUP BY file)
SELECT p.file, h.d.n AS declared_nodes, h.d.m AS declared_edges, p.parsed AS parsed_edges,
       p.rejected AS rejected_lines, coalesce(ids.n, 0) AS distinct_nodes,
       CASE WHEN h.d.m IS NULL THEN NULL ELSE h.d.m = p.parsed END AS edges_match
FROM p LEFT JOIN h USING (file) LEFT JOIN ids USING (file)
