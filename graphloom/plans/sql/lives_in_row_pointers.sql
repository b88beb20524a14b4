WITH m AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS ix FROM nodes_account),
city AS (SELECT id FROM nodes_city),
l AS (SELECT a.ix AS s FROM edges_lives_in e JOIN m a ON e.source = a.id JOIN city b ON e.target = b.id WHERE e.source <> e.target),
d AS (SELECT s + 1 AS pos, count(*) AS n FROM l GROUP BY s)
SELECT r.pos, CAST(sum(coalesce(d.n, 0)) OVER (ORDER BY r.pos) AS BIGINT) AS ptr
FROM (SELECT ix + 1 AS pos FROM m UNION ALL SELECT 0) r LEFT JOIN d USING (pos)
