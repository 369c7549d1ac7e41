WITH @clean@,
l0 AS (SELECT DISTINCT p.pair_id, b.bar_ms FROM pairs p JOIN bars b ON b.symbol = p.leg0),
l1 AS (SELECT DISTINCT p.pair_id, b.bar_ms FROM pairs p JOIN bars b ON b.symbol = p.leg1),
m AS (SELECT coalesce(a.pair_id, b.pair_id) AS pair_id, coalesce(a.bar_ms, b.bar_ms) AS bar_ms,
             a.bar_ms IS NOT NULL AS has0, b.bar_ms IS NOT NULL AS has1
      FROM l0 a FULL OUTER JOIN l1 b ON a.pair_id = b.pair_id AND a.bar_ms = b.bar_ms)
SELECT pair_id, DATE '1970-01-01' + CAST(bar_ms // 86400000 AS INTEGER) AS day,
       CAST(count(*) FILTER (WHERE has0) AS INTEGER) AS leg0_minutes,
       CAST(count(*) FILTER (WHERE has1) AS INTEGER) AS leg1_minutes,
       CAST(count(*) FILTER (WHERE has0 AND has1) AS INTEGER) AS both_minutes
FROM m GROUP BY ALL
