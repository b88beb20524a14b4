WITH m AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS ix FROM nodes_account), v AS (SELECT e.*, a.ix AS s, b.ix AS t FROM edges_follows e JOIN m a ON e.source = a.id JOIN m b ON e.target = b.id WHERE e.source <> e.target),
p AS (SELECT source, target, count(*) FILTER (WHERE created_at < TIMESTAMP '2025-07-01 00:00:00') AS rows_before,
             count(*) AS rows_after FROM v GROUP BY source, target)
SELECT source, target, rows_before, rows_after, rows_after - rows_before AS added FROM p WHERE rows_before <> rows_after
