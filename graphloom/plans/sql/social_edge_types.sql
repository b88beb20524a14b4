SELECT * FROM (VALUES ('attended', 'account', 'venue', 'schema'), ('follows', 'account', 'account', 'schema'),
                      ('lives_in', 'account', 'city', 'schema')) AS r(edge_type, from_type, to_type, resolved_by)
