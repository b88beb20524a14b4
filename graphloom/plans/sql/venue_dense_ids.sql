SELECT row_number() OVER (ORDER BY venue_key) - 1 AS csr_index, venue_key AS original_node_id FROM nodes_venue
