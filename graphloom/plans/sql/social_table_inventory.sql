SELECT 'nodes_account' AS table_name, 'node' AS kind, 'account' AS type_name, 'id' AS key_column, count(*) AS rows FROM nodes_account
UNION ALL SELECT 'nodes_city', 'node', 'city', 'id', count(*) FROM nodes_city
UNION ALL SELECT 'nodes_venue', 'node', 'venue', 'venue_key', count(*) FROM nodes_venue
UNION ALL SELECT 'edges_follows', 'edge', 'follows', NULL, count(*) FROM edges_follows
UNION ALL SELECT 'edges_lives_in', 'edge', 'lives_in', NULL, count(*) FROM edges_lives_in
UNION ALL SELECT 'edges_attended', 'edge', 'attended', NULL, count(*) FROM edges_attended
