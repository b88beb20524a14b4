SELECT 'edges' AS "table", count(*) AS rows FROM edges_follows WHERE source IS NOT NULL AND target IS NOT NULL
UNION ALL SELECT 'nodes', count(*) FROM nodes_account
