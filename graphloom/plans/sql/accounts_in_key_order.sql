SELECT row_number() OVER (ORDER BY id) - 1 AS pos, * FROM nodes_account
