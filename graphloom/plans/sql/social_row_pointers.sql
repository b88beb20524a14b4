WITH m AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS ix FROM nodes_account),
city AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS ix FROM nodes_city),
venue AS (SELECT venue_key AS id, row_number() OVER (ORDER BY venue_key) - 1 AS ix FROM nodes_venue),
f AS (SELECT a.ix AS s FROM edges_follows e JOIN m a ON e.source = a.id JOIN m b ON e.target = b.id WHERE e.source <> e.target),
l AS (SELECT a.ix AS s FROM edges_lives_in e JOIN m a ON e.source = a.id JOIN city b ON e.target = b.id WHERE e.source <> e.target),
t AS (SELECT a.ix AS s FROM edges_attended e JOIN m a ON e.source = a.id JOIN venue b ON e.target = b.id),
d AS (SELECT 'follows' AS edge_type, s + 1 AS pos, count(*) AS n FROM f GROUP BY s
      UNION ALL SELECT 'lives_in', s + 1, count(*) FROM l GROUP BY s
      UNION ALL SELECT 'attended', s + 1, count(*) FROM t GROUP BY s),
r AS (SELECT et.edge_type, p.pos FROM (VALUES ('follows'), ('lives_in'), ('attended')) et(edge_type),
      (SELECT ix + 1 AS pos FROM m UNION ALL SELECT 0) p)
SELECT r.edge_type, r.pos,
       CAST(sum(coalesce(d.n, 0)) OVER (PARTITION BY r.edge_type ORDER BY r.pos) AS BIGINT) AS ptr
FROM r LEFT JOIN d ON d.edge_type = r.edge_type AND d.pos = r.pos
