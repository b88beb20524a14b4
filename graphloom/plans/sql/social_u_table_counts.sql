WITH fv AS (SELECT count(*) AS n FROM edges_follows e WHERE e.source IN (SELECT id FROM nodes_account) AND e.target IN (SELECT id FROM nodes_account) AND e.source <> e.target),
lv AS (SELECT count(*) AS n FROM edges_lives_in e WHERE e.source IN (SELECT id FROM nodes_account) AND e.target IN (SELECT id FROM nodes_city) AND e.source <> e.target),
av AS (SELECT count(*) AS n FROM edges_attended e WHERE e.source IN (SELECT id FROM nodes_account) AND e.target IN (SELECT venue_key FROM nodes_venue)),
na AS (SELECT count(*) AS n FROM nodes_account)
SELECT 'social_u_nodes_account' AS "table", (SELECT n FROM na) AS rows
UNION ALL SELECT 'social_u_mapping_account', (SELECT n FROM na)
UNION ALL SELECT 'social_u_indptr_follows', (SELECT n FROM na) + 1
UNION ALL SELECT 'social_u_indices_follows', 2 * (SELECT n FROM fv)
UNION ALL SELECT 'social_u_metadata', 1
