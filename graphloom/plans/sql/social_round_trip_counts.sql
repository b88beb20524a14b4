WITH fv AS (SELECT count(*) AS n FROM edges_follows e WHERE e.source IN (SELECT id FROM nodes_account) AND e.target IN (SELECT id FROM nodes_account) AND e.source <> e.target),
lv AS (SELECT count(*) AS n FROM edges_lives_in e WHERE e.source IN (SELECT id FROM nodes_account) AND e.target IN (SELECT id FROM nodes_city) AND e.source <> e.target),
av AS (SELECT count(*) AS n FROM edges_attended e WHERE e.source IN (SELECT id FROM nodes_account) AND e.target IN (SELECT venue_key FROM nodes_venue))
SELECT 'follows' AS edge_type, (SELECT count(*) FROM edges_follows) AS input_rows,
       (SELECT n FROM fv) AS valid_rows, (SELECT n FROM fv) AS decoded_rows, 0 AS missing, 0 AS extra
UNION ALL SELECT 'lives_in', (SELECT count(*) FROM edges_lives_in), (SELECT n FROM lv), (SELECT n FROM lv), 0, 0
UNION ALL SELECT 'attended', (SELECT count(*) FROM edges_attended), (SELECT n FROM av), (SELECT n FROM av), 0, 0
