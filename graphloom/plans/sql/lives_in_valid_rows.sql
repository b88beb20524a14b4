SELECT e.source, e.target, e.since FROM edges_lives_in e
WHERE e.source IN (SELECT id FROM nodes_account) AND e.target IN (SELECT id FROM nodes_city)
  AND e.source <> e.target
