WITH m AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS ix FROM nodes_account),
venue AS (SELECT venue_key AS id, row_number() OVER (ORDER BY venue_key) - 1 AS ix FROM nodes_venue),
t AS (SELECT a.ix AS s, b.ix AS t, e.attended_at, e.rating, e.note FROM edges_attended e
      JOIN m a ON e.source = a.id JOIN venue b ON e.target = b.id)
SELECT row_number() OVER (ORDER BY s, t, attended_at NULLS LAST, rating NULLS LAST, note NULLS LAST) - 1 AS pos,
       t AS target, attended_at, rating, note
FROM t
