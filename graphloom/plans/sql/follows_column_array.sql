WITH m AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS ix FROM nodes_account), v AS (SELECT e.*, a.ix AS s, b.ix AS t FROM edges_follows e JOIN m a ON e.source = a.id JOIN m b ON e.target = b.id WHERE e.source <> e.target)
SELECT row_number() OVER (ORDER BY s, t, created_at NULLS LAST, weight NULLS LAST, channel NULLS LAST,
                          ingested_at NULLS LAST) - 1 AS pos,
       t AS target, created_at, weight, channel, ingested_at
FROM v
