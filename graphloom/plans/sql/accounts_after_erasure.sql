WITH valid_age AS (SELECT id FROM nodes_account WHERE age IS NULL OR age >= 18),
follows AS (SELECT e.source AS id, count(*) AS n FROM edges_follows e
            JOIN valid_age s ON e.source = s.id JOIN valid_age t ON e.target = t.id
            WHERE e.source <> e.target GROUP BY 1),
lives_in AS (SELECT e.source AS id, count(*) AS n FROM edges_lives_in e
             JOIN nodes_city c ON e.target = c.id WHERE e.source <> e.target GROUP BY 1),
attended AS (SELECT e.source AS id, count(*) AS n FROM edges_attended e
             JOIN nodes_venue v ON e.target = v.venue_key GROUP BY 1)
SELECT row_number() OVER (ORDER BY a.id) - 1 AS csr_index, a.id,
       coalesce(f.n, 0) AS follows, coalesce(l.n, 0) AS lives_in, coalesce(t.n, 0) AS attended
FROM valid_age a LEFT JOIN follows f USING (id) LEFT JOIN lives_in l USING (id) LEFT JOIN attended t USING (id)
