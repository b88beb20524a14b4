SELECT 'nodes' AS kind, 'id,club' AS line
UNION ALL
SELECT 'nodes', CAST(id AS VARCHAR) || ',' ||
       CASE WHEN regexp_matches(coalesce(club, ''), '[,"\r\n]')
            THEN '"' || replace(club, '"', '""') || '"' ELSE coalesce(club, '') END
FROM nodes_account
UNION ALL
SELECT 'edges', 'source,target'
UNION ALL
SELECT 'edges', CAST(source AS VARCHAR) || ',' || CAST(target AS VARCHAR)
FROM edges_follows WHERE source IS NOT NULL AND target IS NOT NULL
