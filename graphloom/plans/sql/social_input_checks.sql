WITH
nk AS (SELECT 'nodes_account' AS tbl, id AS k FROM nodes_account UNION ALL SELECT 'nodes_city', CAST(id AS BIGINT)::VARCHAR FROM nodes_city
       UNION ALL SELECT 'nodes_venue', venue_key FROM nodes_venue),
nc AS (SELECT tbl, k, count(*) AS n FROM (SELECT tbl, CAST(k AS VARCHAR) AS k FROM nk) GROUP BY tbl, k),
node_rows AS (SELECT tbl AS "table", 'null_key' AS "check", CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS rows FROM nc GROUP BY tbl
              UNION ALL SELECT tbl, 'duplicate_key', CAST(coalesce(sum(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0) AS BIGINT) FROM nc GROUP BY tbl),
e AS (SELECT 'edges_follows' AS tbl, source IS NULL OR target IS NULL AS nul,
             source IS NOT NULL AND source NOT IN (SELECT id FROM nodes_account) AS ds,
             target IS NOT NULL AND target NOT IN (SELECT id FROM nodes_account) AS dt,
             coalesce(source = target, false) AS sl FROM edges_follows
      UNION ALL SELECT 'edges_lives_in', source IS NULL OR target IS NULL,
             source IS NOT NULL AND source NOT IN (SELECT id FROM nodes_account),
             target IS NOT NULL AND target NOT IN (SELECT id FROM nodes_city),
             coalesce(source = target, false) FROM edges_lives_in
      UNION ALL SELECT 'edges_attended', source IS NULL OR target IS NULL,
             source IS NOT NULL AND source NOT IN (SELECT id FROM nodes_account),
             target IS NOT NULL AND target NOT IN (SELECT venue_key FROM nodes_venue),
             false FROM edges_attended),
rep AS (SELECT 'edges_follows' AS tbl, CAST(sum(n - 1) AS BIGINT) AS r FROM (SELECT *, count(*) AS n FROM edges_follows GROUP BY ALL)
        UNION ALL SELECT 'edges_lives_in', CAST(sum(n - 1) AS BIGINT) FROM (SELECT *, count(*) AS n FROM edges_lives_in GROUP BY ALL)
        UNION ALL SELECT 'edges_attended', CAST(sum(n - 1) AS BIGINT) FROM (SELECT *, count(*) AS n FROM edges_attended GROUP BY ALL))
SELECT * FROM node_rows
UNION ALL SELECT tbl, 'null_endpoint', count(*) FILTER (WHERE nul) FROM e GROUP BY tbl
UNION ALL SELECT tbl, 'dangling_source', count(*) FILTER (WHERE ds) FROM e GROUP BY tbl
UNION ALL SELECT tbl, 'dangling_target', count(*) FILTER (WHERE dt) FROM e GROUP BY tbl
UNION ALL SELECT tbl, 'self_loop', count(*) FILTER (WHERE sl) FROM e GROUP BY tbl
UNION ALL SELECT tbl, 'repeated_row', r FROM rep
