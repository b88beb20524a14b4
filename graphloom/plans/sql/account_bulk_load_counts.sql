WITH ok AS (SELECT count(*) AS n FROM edges_follows
            WHERE source IN (SELECT id FROM nodes_account) AND target IN (SELECT id FROM nodes_account))
SELECT 'nodes' AS output, (SELECT count(*) FROM nodes_account) AS rows
UNION ALL SELECT 'edges', (SELECT n FROM ok)
UNION ALL SELECT 'rejected_edges', (SELECT count(*) FROM edges_follows) - (SELECT n FROM ok)
