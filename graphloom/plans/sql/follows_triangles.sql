WITH arcs AS (SELECT DISTINCT e.source AS s, e.target AS t FROM edges_follows e
  JOIN (SELECT DISTINCT id FROM nodes_account) a ON e.source = a.id JOIN (SELECT DISTINCT id FROM nodes_account) b ON e.target = b.id
  WHERE e.source <> e.target),
links AS (SELECT s, t FROM arcs UNION SELECT t, s FROM arcs),
found AS (SELECT a.s AS id, count(*) // 2 AS n FROM links a JOIN links b ON a.t = b.s JOIN links c ON b.t = c.s AND c.t = a.s GROUP BY 1)
SELECT id, coalesce(n, 0) AS triangles FROM nodes_account LEFT JOIN found USING (id)
