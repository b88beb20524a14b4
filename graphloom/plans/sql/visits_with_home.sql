WITH visits AS (SELECT *, row_number() OVER () AS visit FROM edges_attended),
homes AS (SELECT v.visit, l.target AS home_city, l.since AS home_since,
                 row_number() OVER (PARTITION BY v.visit ORDER BY l.since DESC NULLS LAST, l.target) AS place
          FROM visits v JOIN edges_lives_in l ON v.source = l.source
          WHERE l.target IN (SELECT id FROM nodes_city) AND (l.since IS NULL OR l.since <= CAST(v.attended_at AS DATE)))
SELECT v.* EXCLUDE (visit), h.home_city, h.home_since FROM visits v LEFT JOIN homes h ON v.visit = h.visit AND h.place = 1
