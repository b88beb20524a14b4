WITH m AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS ix FROM nodes_account),
city AS (SELECT id FROM nodes_city),
venue AS (SELECT venue_key AS id FROM nodes_venue),
f AS (SELECT 'follows' AS et, CAST(e.source AS VARCHAR) AS s, e.target AS tk, CAST(e.target AS VARCHAR) AS t
      FROM edges_follows e JOIN m a ON e.source = a.id JOIN m b ON e.target = b.id WHERE e.source <> e.target),
l AS (SELECT 'lives_in' AS et, CAST(e.source AS VARCHAR) AS s, e.target AS tk, CAST(e.target AS VARCHAR) AS t
      FROM edges_lives_in e JOIN m a ON e.source = a.id JOIN city b ON e.target = b.id WHERE e.source <> e.target),
t AS (SELECT 'attended' AS et, CAST(e.source AS VARCHAR) AS s, e.target AS tk, e.target AS t
      FROM edges_attended e JOIN m a ON e.source = a.id JOIN venue b ON e.target = b.id),
outd AS (SELECT et, max(n) AS mo, sum(n) AS entries FROM (SELECT et, s, count(*) AS n FROM f GROUP BY et, s
          UNION ALL SELECT et, s, count(*) FROM l GROUP BY et, s UNION ALL SELECT et, s, count(*) FROM t GROUP BY et, s) GROUP BY et),
ind AS (SELECT 'follows' AS et, tk::VARCHAR AS t, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, tk) AS r FROM f GROUP BY tk
        UNION ALL SELECT 'lives_in', tk::VARCHAR, count(*), row_number() OVER (ORDER BY count(*) DESC, tk) FROM l GROUP BY tk
        UNION ALL SELECT 'attended', tk, count(*), row_number() OVER (ORDER BY count(*) DESC, tk) FROM t GROUP BY tk)
SELECT o.et AS edge_type, CAST(o.entries AS BIGINT) AS entries, o.mo AS max_out_degree, i.n AS max_in_degree,
       i.t AS top_target, i.n / o.entries AS top_share
FROM outd o JOIN ind i ON i.et = o.et AND i.r = 1
