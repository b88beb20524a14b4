SELECT e.*, CASE WHEN source IS NULL OR target IS NULL THEN 'null_endpoint'
                 WHEN source NOT IN (SELECT id FROM nodes_account) OR target NOT IN (SELECT id FROM nodes_account) THEN 'dangling'
                 WHEN source = target THEN 'self_loop' END AS reason
FROM edges_follows e
WHERE source IS NULL OR target IS NULL OR source NOT IN (SELECT id FROM nodes_account)
   OR target NOT IN (SELECT id FROM nodes_account) OR source = target
