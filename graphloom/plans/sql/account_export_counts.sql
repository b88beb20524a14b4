WITH m AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS ix FROM nodes_account), v AS (SELECT e.*, a.ix AS s, b.ix AS t FROM edges_follows e JOIN m a ON e.source = a.id JOIN m b ON e.target = b.id WHERE e.source <> e.target),
n AS (SELECT count(*) AS c FROM nodes_account),
both_set AS (SELECT count(*) AS c FROM edges_follows WHERE source IS NOT NULL AND target IS NOT NULL),
ok AS (SELECT count(*) AS c FROM edges_follows
       WHERE source IN (SELECT id FROM nodes_account) AND target IN (SELECT id FROM nodes_account))
SELECT 'csv' AS format, (SELECT c FROM n) AS node_rows, (SELECT c FROM both_set) AS edge_rows
UNION ALL SELECT 'tables', (SELECT c FROM n), (SELECT c FROM both_set)
UNION ALL SELECT 'edge_list', (SELECT c FROM n), (SELECT c FROM both_set)
UNION ALL SELECT 'binary', (SELECT c FROM n), (SELECT count(*) FROM v)
UNION ALL SELECT 'bulk_load', (SELECT c FROM n), (SELECT c FROM ok)
