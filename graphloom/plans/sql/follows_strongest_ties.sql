WITH RECURSIVE arcs AS (
  SELECT source, target, max(weight) AS weight FROM edges_follows
  WHERE source <> target AND weight > 0 AND weight <= 1 AND NOT isnan(weight)
    AND source IN (SELECT id FROM nodes_account) AND target IN (SELECT id FROM nodes_account)
  GROUP BY ALL),
ties(id, strength) USING KEY (id) AS (
  SELECT id, CAST(1 AS DOUBLE) FROM nodes_account WHERE id = 12
  UNION
  SELECT a.source, max(a.weight * t.strength) FROM ties t JOIN arcs a ON a.target = t.id
  LEFT JOIN recurring.ties known ON known.id = a.source
  WHERE known.id IS NULL OR a.weight * t.strength > known.strength * (1 + 1e-14)
  GROUP BY a.source)
SELECT n.id, t.strength FROM nodes_account n LEFT JOIN ties t ON n.id = t.id
