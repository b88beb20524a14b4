WITH m AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS ix FROM nodes_account), v AS (SELECT e.*, a.ix AS s, b.ix AS t FROM edges_follows e JOIN m a ON e.source = a.id JOIN m b ON e.target = b.id WHERE e.source <> e.target)
SELECT m.ix AS node, count(v.s) AS deg FROM m LEFT JOIN v ON v.s = m.ix GROUP BY m.ix
