SELECT row_number() OVER (ORDER BY source, target) - 1 AS pos, source, target
FROM edges_follows WHERE source IS NOT NULL AND target IS NOT NULL
