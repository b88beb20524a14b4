WITH a AS (SELECT ingested_at, max(created_at) AS mc FROM edges_follows GROUP BY ingested_at),
b AS (SELECT ingested_at, max(mc) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM a),
r AS (SELECT CAST(created_at AS DATE) AS day,
             coalesce(CAST(CAST(created_at AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) <= b.m - INTERVAL 2 DAY, false) AS late
      FROM edges_follows e JOIN b USING (ingested_at))
SELECT day, count(*) FILTER (WHERE NOT late) AS follows, count(*) FILTER (WHERE late) AS late_dropped FROM r GROUP BY day
