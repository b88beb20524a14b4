WITH m AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS ix FROM nodes_account), v AS (SELECT e.*, a.ix AS s, b.ix AS t FROM edges_follows e JOIN m a ON e.source = a.id JOIN m b ON e.target = b.id WHERE e.source <> e.target),
g AS (SELECT source, target, created_at, weight, channel, ingested_at, count(*) AS n FROM v
      GROUP BY source, target, created_at, weight, channel, ingested_at)
SELECT source, target, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows FROM g
GROUP BY source, target HAVING sum(n) >= 2
