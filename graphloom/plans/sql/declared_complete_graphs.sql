WITH h AS (SELECT file, arg_min(TRY_CAST(regexp_extract(regexp_replace(line, '\r$', ''), '^# Nodes: ([0-9]+) Edges: ([0-9]+)$', 1) AS BIGINT), line_no) AS n
      FROM edge_list_lines WHERE regexp_matches(regexp_replace(line, '\r$', ''), '^# Nodes: ([0-9]+) Edges: ([0-9]+)$') GROUP BY file)
SELECT file, i AS source, j AS target
FROM h, LATERAL (SELECT range AS i FROM range(0, h.n)) a, LATERAL (SELECT range AS j FROM range(a.i + 1, h.n)) b
