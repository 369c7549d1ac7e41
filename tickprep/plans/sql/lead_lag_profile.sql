WITH @clean@,
returns AS (
  SELECT b.symbol, b.bar_ms, ln(b.close / p.close) AS ret
  FROM bars b JOIN bars p ON p.symbol = b.symbol AND p.bar_ms = b.bar_ms - 60000),
lags AS (
  SELECT pair_id, leg0, leg1, unnest(range(-5, 6))::INT AS lag FROM pairs
  WHERE leg0 IN (SELECT symbol FROM bars) AND leg1 IN (SELECT symbol FROM bars)),
met AS (
  SELECT l.pair_id, l.lag, a.ret AS x, b.ret AS y
  FROM lags l JOIN returns a ON a.symbol = l.leg0
  JOIN returns b ON b.symbol = l.leg1 AND b.bar_ms = a.bar_ms + l.lag * 60000)
SELECT l.pair_id, l.lag, count(x) AS observations,
       CASE WHEN count(x) > 1 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM lags l LEFT JOIN met m ON m.pair_id = l.pair_id AND m.lag = l.lag
GROUP BY l.pair_id, l.lag
