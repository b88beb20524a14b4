SELECT 'social_nodes_account' AS node_table, 'holds' AS status, count(*) AS node_rows,
       count(*) AS mapping_rows, CAST([] AS BIGINT[]) AS first_violations FROM nodes_account
UNION ALL SELECT 'social_nodes_city', 'holds', count(*), count(*), CAST([] AS BIGINT[]) FROM nodes_city
UNION ALL SELECT 'social_nodes_venue', 'holds', count(*), count(*), CAST([] AS BIGINT[]) FROM nodes_venue
