WITH fv AS (SELECT count(*) AS n FROM edges_follows e WHERE e.source IN (SELECT id FROM nodes_account) AND e.target IN (SELECT id FROM nodes_account) AND e.source <> e.target),
lv AS (SELECT count(*) AS n FROM edges_lives_in e WHERE e.source IN (SELECT id FROM nodes_account) AND e.target IN (SELECT id FROM nodes_city) AND e.source <> e.target),
av AS (SELECT count(*) AS n FROM edges_attended e WHERE e.source IN (SELECT id FROM nodes_account) AND e.target IN (SELECT venue_key FROM nodes_venue))
SELECT CAST((SELECT count(*) FROM nodes_account) + (SELECT count(*) FROM nodes_city)
            + (SELECT count(*) FROM nodes_venue) AS BIGINT) AS n_nodes,
       CAST((SELECT n FROM fv) + (SELECT n FROM lv) + (SELECT n FROM av) AS BIGINT) AS n_edges,
       true AS directed
