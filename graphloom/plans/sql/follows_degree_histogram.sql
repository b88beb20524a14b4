WITH m AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS ix FROM nodes_account), v AS (SELECT e.*, a.ix AS s, b.ix AS t FROM edges_follows e JOIN m a ON e.source = a.id JOIN m b ON e.target = b.id WHERE e.source <> e.target),
ends AS (SELECT s AS x FROM v UNION ALL SELECT t FROM v),
deg AS (SELECT m.ix, count(ends.x) AS d FROM m LEFT JOIN ends ON ends.x = m.ix GROUP BY m.ix)
SELECT d AS degree, count(*) AS accounts FROM deg GROUP BY d
