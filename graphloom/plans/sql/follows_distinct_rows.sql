SELECT DISTINCT * FROM edges_follows
