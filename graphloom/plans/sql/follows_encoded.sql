WITH m AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS ix FROM nodes_account)
SELECT a.ix AS csr_source, b.ix AS csr_target, e.created_at, e.weight, e.channel, e.ingested_at
FROM edges_follows e JOIN m a ON e.source = a.id JOIN m b ON e.target = b.id
