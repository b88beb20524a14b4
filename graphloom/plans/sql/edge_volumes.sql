WITH edges AS (
  SELECT 'follows' AS edge_type, CAST(created_at AS DATE) AS day, channel, source FROM edges_follows
  UNION ALL SELECT 'lives_in', since, NULL, source FROM edges_lives_in
  UNION ALL SELECT 'attended', CAST(attended_at AS DATE), NULL, source FROM edges_attended)
SELECT 3 AS level, edge_type, day, channel, count(*) AS edges, count(DISTINCT source) AS sources FROM edges GROUP BY 2, 3, 4
UNION ALL SELECT 2, edge_type, day, NULL, count(*), count(DISTINCT source) FROM edges GROUP BY 2, 3
UNION ALL SELECT 1, edge_type, NULL, NULL, count(*), count(DISTINCT source) FROM edges GROUP BY 2
UNION ALL SELECT 0, NULL, NULL, NULL, count(*), count(DISTINCT source) FROM edges
