WITH d AS (
  SELECT path, unnest(regexp_extract_all(content, '(?i)CREATE\s+REL\s+TABLE\s+`?(\w+)`?\s*\(\s*FROM\s+`?(\w+)`?\s+TO\s+`?(\w+)`?', 1)) AS e,
               unnest(regexp_extract_all(content, '(?i)CREATE\s+REL\s+TABLE\s+`?(\w+)`?\s*\(\s*FROM\s+`?(\w+)`?\s+TO\s+`?(\w+)`?', 2)) AS f,
               unnest(regexp_extract_all(content, '(?i)CREATE\s+REL\s+TABLE\s+`?(\w+)`?\s*\(\s*FROM\s+`?(\w+)`?\s+TO\s+`?(\w+)`?', 3)) AS t,
               unnest(range(len(regexp_extract_all(content, '(?i)CREATE\s+REL\s+TABLE\s+`?(\w+)`?\s*\(\s*FROM\s+`?(\w+)`?\s+TO\s+`?(\w+)`?', 1)))) AS i
  FROM schema_files)
SELECT path, lower(e) AS edge, arg_max(lower(f), i) AS from_type, arg_max(lower(t), i) AS to_type
FROM d GROUP BY path, lower(e)
