WITH m AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS ix FROM nodes_account), v AS (SELECT e.*, a.ix AS s, b.ix AS t FROM edges_follows e JOIN m a ON e.source = a.id JOIN m b ON e.target = b.id WHERE e.source <> e.target),
n AS (SELECT count(*) AS c FROM m),
e AS (SELECT s, t, row_number() OVER (ORDER BY s, t) - 1 AS r FROM v)
SELECT 0 AS "offset", 1346457171 AS word
UNION ALL SELECT 4, 1
UNION ALL SELECT 8, (SELECT c FROM n)
UNION ALL SELECT 12, (SELECT count(*) FROM v)
UNION ALL SELECT 16, 1
UNION ALL SELECT 20 + 4 * ix, ix FROM m
UNION ALL SELECT 20 + 4 * (SELECT c FROM n) + 8 * r, s FROM e
UNION ALL SELECT 24 + 4 * (SELECT c FROM n) + 8 * r, t FROM e
