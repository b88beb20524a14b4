SELECT row_number() OVER (ORDER BY name) AS position, name FROM (
  SELECT 'handle' AS name, count(handle) AS c FROM nodes_account
  UNION ALL SELECT 'display_name', count(display_name) FROM nodes_account
  UNION ALL SELECT 'age', count(age) FROM nodes_account
  UNION ALL SELECT 'club', count(club) FROM nodes_account
  UNION ALL SELECT 'joined_at', count(joined_at) FROM nodes_account
  UNION ALL SELECT 'interests', count(interests) FROM nodes_account
  UNION ALL SELECT 'bio', count(bio) FROM nodes_account
  UNION ALL SELECT 'home', count(home) FROM nodes_account
) WHERE c > 0
