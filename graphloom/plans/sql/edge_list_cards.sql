WITH RECURSIVE e AS (
  SELECT file, CAST(f[1] AS BIGINT) AS a, CAST(f[2] AS BIGINT) AS b
  FROM (SELECT file, regexp_extract_all(regexp_replace(line, '\r$', ''), '[0-9]+') AS f, regexp_replace(line, '\r$', '') AS t FROM edge_list_lines)
  WHERE regexp_full_match(t, '\s*[0-9]+[ \t]+[0-9]+\s*') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL),
nodes AS (SELECT file, a AS x FROM e UNION SELECT file, b FROM e),
arcs AS (SELECT DISTINCT file, a, b FROM e WHERE a <> b),
links AS (SELECT file, a, b FROM arcs UNION SELECT file, b, a FROM arcs),
reach AS (SELECT file, a, b FROM arcs UNION SELECT r.file, r.a, s.b FROM reach r JOIN arcs s ON r.file = s.file AND r.b = s.a),
touch AS (SELECT file, a, b FROM links UNION SELECT r.file, r.a, s.b FROM touch r JOIN links s ON r.file = s.file AND r.b = s.a),
scc AS (SELECT file, max(n) AS n FROM (SELECT r.file, r.a, count(*) AS n FROM reach r JOIN reach s ON r.file = s.file AND r.a = s.b AND r.b = s.a GROUP BY ALL) GROUP BY 1),
wcc AS (SELECT file, max(n) AS n FROM (SELECT file, a, count(*) AS n FROM touch GROUP BY ALL) GROUP BY 1),
degree AS (SELECT file, a AS x, count(*) AS d FROM links GROUP BY ALL),
around AS (SELECT p.file, p.a AS x, count(*) // 2 AS t FROM links p JOIN links q ON p.file = q.file AND p.b = q.a
           JOIN links r ON q.file = r.file AND q.b = r.a AND r.b = p.a GROUP BY ALL),
card AS (SELECT file, count(*) AS nodes, coalesce(sum(t), 0) // 3 AS triangles, avg(CASE WHEN d >= 2 THEN 2.0 * coalesce(t, 0) / (d * (d - 1)) ELSE 0 END) AS clustering
         FROM nodes LEFT JOIN degree USING (file, x) LEFT JOIN around USING (file, x) GROUP BY file)
SELECT file, coalesce(nodes, 0) AS nodes, (SELECT count(*) FROM arcs WHERE arcs.file = f.file) AS arcs,
       coalesce(wcc.n, if(nodes > 0, 1, 0)) AS largest_wcc, coalesce(scc.n, if(nodes > 0, 1, 0)) AS largest_scc,
       CAST(coalesce(triangles, 0) AS BIGINT) AS triangles, clustering
FROM (SELECT DISTINCT file FROM edge_list_lines) f LEFT JOIN card USING (file) LEFT JOIN scc USING (file) LEFT JOIN wcc USING (file)
