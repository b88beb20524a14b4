SELECT * FROM edges_follows e
WHERE e.source IN (SELECT id FROM nodes_account) AND e.target IN (SELECT id FROM nodes_account)
  AND e.source <> e.target
