WITH arcs AS (SELECT DISTINCT e.source AS s, e.target AS t FROM edges_follows e
  JOIN (SELECT DISTINCT id FROM nodes_account) a ON e.source = a.id JOIN (SELECT DISTINCT id FROM nodes_account) b ON e.target = b.id
  WHERE e.source <> e.target),
reached AS (SELECT s, t FROM arcs UNION SELECT a.s, b.t FROM arcs a JOIN arcs b ON a.t = b.s WHERE a.s <> b.t)
SELECT id, (SELECT count(*) FROM arcs WHERE s = id) AS one_hop, (SELECT count(*) FROM reached WHERE s = id) AS within_two_hops
FROM nodes_account
