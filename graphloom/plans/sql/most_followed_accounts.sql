WITH m AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS ix FROM nodes_account), v AS (SELECT e.*, a.ix AS s, b.ix AS t FROM edges_follows e JOIN m a ON e.source = a.id JOIN m b ON e.target = b.id WHERE e.source <> e.target),
f AS (SELECT target AS id, count(DISTINCT source) AS followers FROM v GROUP BY target)
SELECT row_number() OVER (ORDER BY followers DESC, id) AS rank, id, followers
FROM f ORDER BY followers DESC, id LIMIT 100
