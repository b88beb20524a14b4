WITH c AS (
  SELECT table_name, column_name, ordinal_position AS p,
         CASE data_type WHEN 'BIGINT' THEN 'INT64' WHEN 'INTEGER' THEN 'INT32' WHEN 'SMALLINT' THEN 'INT16'
              WHEN 'TINYINT' THEN 'INT8' WHEN 'DOUBLE' THEN 'DOUBLE' WHEN 'FLOAT' THEN 'FLOAT'
              WHEN 'BOOLEAN' THEN 'BOOL' WHEN 'VARCHAR' THEN 'STRING' WHEN 'DATE' THEN 'DATE'
              WHEN 'TIMESTAMP' THEN 'TIMESTAMP' WHEN 'BLOB' THEN 'BLOB' ELSE 'STRING' END AS ct
  FROM information_schema.columns),
n AS (SELECT replace(table_name, 'nodes_', '') AS t, string_agg(column_name || ' ' || ct, ', ' ORDER BY p) AS cols,
             first(column_name ORDER BY p) AS k
      FROM c WHERE table_name IN ('nodes_account', 'nodes_city', 'nodes_venue') GROUP BY table_name),
e AS (SELECT replace(table_name, 'edges_', '') AS t, string_agg(', ' || column_name || ' ' || ct, '' ORDER BY p) AS props
      FROM c WHERE table_name IN ('edges_follows', 'edges_lives_in', 'edges_attended')
        AND column_name NOT IN ('source', 'target') GROUP BY table_name),
ends AS (SELECT * FROM (VALUES ('follows', 'account', 'account'), ('lives_in', 'account', 'city'),
                               ('attended', 'account', 'venue')) v(t, f, tt)),
s AS (SELECT 0 AS g, t, 'CREATE NODE TABLE ' || t || '(' || cols || ', PRIMARY KEY(' || k
                        || ')) WITH (storage = ''./social_csr/social'');' AS statement FROM n
      UNION ALL
      SELECT 1, ends.t, 'CREATE REL TABLE ' || ends.t || '(FROM ' || f || ' TO ' || tt || coalesce(props, '')
                        || ') WITH (storage = ''./social_csr/social'');' FROM ends LEFT JOIN e USING (t))
SELECT row_number() OVER (ORDER BY g, t) AS line_no, statement FROM s
