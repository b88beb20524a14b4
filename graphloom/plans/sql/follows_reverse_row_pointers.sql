WITH m AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS ix FROM nodes_account), v AS (SELECT e.*, a.ix AS s, b.ix AS t FROM edges_follows e JOIN m a ON e.source = a.id JOIN m b ON e.target = b.id WHERE e.source <> e.target),
d AS (SELECT t + 1 AS pos, count(*) AS n FROM v GROUP BY t)
SELECT r.pos, CAST(sum(coalesce(d.n, 0)) OVER (ORDER BY r.pos) AS BIGINT) AS ptr
FROM (SELECT ix + 1 AS pos FROM m UNION ALL SELECT 0) r LEFT JOIN d USING (pos)
