SELECT row_number() OVER (ORDER BY id) - 1 AS csr_index, id AS original_node_id FROM nodes_account
