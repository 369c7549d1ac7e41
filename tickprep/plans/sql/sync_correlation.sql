WITH @clean@, @holidays@, @session@,
st AS (SELECT p.pair_id, a.close AS x, b.close AS y FROM pairs p JOIN bars a ON a.symbol = p.leg0
       JOIN bars b ON b.symbol = p.leg1 AND b.bar_ms = a.bar_ms),
se AS (SELECT pair_id, leg0_close AS x, leg1_close AS y FROM session),
stats AS (
  SELECT 'strict' AS table_name, pair_id, count(*) AS n, corr(x, y) AS c, stddev_samp(x) AS sx, stddev_samp(y) AS sy FROM st GROUP BY pair_id
  UNION ALL
  SELECT 'session', pair_id, count(*), corr(x, y), stddev_samp(x), stddev_samp(y) FROM se GROUP BY pair_id),
names AS (SELECT unnest(['strict', 'session']) AS table_name)
SELECT p.pair_id, names.table_name, coalesce(n, 0) AS rows,
       CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN c END AS correlation
FROM pairs p JOIN names ON TRUE LEFT JOIN stats s ON s.pair_id = p.pair_id AND s.table_name = names.table_name
