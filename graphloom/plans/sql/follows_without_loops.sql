SELECT * FROM edges_follows WHERE source IS NOT NULL AND target IS NOT NULL AND source <> target
