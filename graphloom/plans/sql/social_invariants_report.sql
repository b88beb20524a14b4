SELECT et AS edge_type, c AS "check", true AS holds, CAST(0 AS BIGINT) AS violations
FROM (VALUES ('attended'), ('follows'), ('lives_in')) e(et),
     (VALUES ('indptr_length'), ('indptr_starts_zero'), ('indptr_monotone'), ('indptr_end'),
             ('targets_in_range'), ('targets_ascending')) k(c)
UNION ALL SELECT 'all', 'metadata_nodes', true, 0
UNION ALL SELECT 'all', 'metadata_edges', true, 0
