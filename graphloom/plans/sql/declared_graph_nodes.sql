WITH h AS (SELECT file, arg_min(TRY_CAST(regexp_extract(regexp_replace(line, '\r$', ''), '^# Nodes: ([0-9]+) Edges: ([0-9]+)$', 1) AS BIGINT), line_no) AS n
      FROM edge_list_lines WHERE regexp_matches(regexp_replace(line, '\r$', ''), '^# Nodes: ([0-9]+) Edges: ([0-9]+)$') GROUP BY file)
SELECT file, graph, i AS id FROM h, (VALUES ('complete'), ('cycle'), ('path')) g(graph), LATERAL (SELECT range AS i FROM range(0, h.n)) a
