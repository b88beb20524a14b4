SELECT id, coalesce(club, '') AS club FROM nodes_account
