WITH arcs AS (SELECT DISTINCT e.source AS s, e.target AS t FROM edges_follows e
  JOIN (SELECT DISTINCT id FROM nodes_account) a ON e.source = a.id JOIN (SELECT DISTINCT id FROM nodes_account) b ON e.target = b.id
  WHERE e.source <> e.target),
shared AS (SELECT a.s, b.t, count(*) AS n FROM arcs a JOIN arcs b ON a.t = b.s
           WHERE a.s <> b.t AND (a.s, b.t) NOT IN (SELECT (s, t) FROM arcs) GROUP BY 1, 2)
SELECT s AS id, row_number() OVER (PARTITION BY s ORDER BY n DESC, t) AS rank, t AS suggested, n AS shared
FROM shared QUALIFY rank <= 10
